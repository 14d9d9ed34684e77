"""Reading whole tables from files or databases, in parallel and without row caps.

A table is described by a ``TableSource``.  File sources go through
``spark.read`` so filters and projections reach the scan.  Database sources
use the JDBC reader split into parallel ranges: numeric keys use Spark's
``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``, text keys
use explicit range predicates, so no single task reads the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from copyproof.session import table_path


@dataclass(frozen=True)
class TableSource:
    """Where a table lives and how to split its read.

    ``fmt`` is a Spark data source name (``parquet``, ``orc``, ``csv``,
    ``json``, ``jdbc``...).  For JDBC, ``options`` carries ``url``, ``driver``,
    ``user``, ``password`` (take secrets from the environment, never from code)
    and ``dbtable`` or ``query``.
    """

    fmt: str
    path: str | None = None
    options: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    range_predicates: tuple[str, ...] = ()
    fetch_size: int = 10_000


def string_range_predicates(column: str, boundaries: list[str]) -> tuple[str, ...]:
    """Range predicates that split a text key into contiguous, disjoint parts.

    Every value, NULL included, falls in exactly one part: the first part takes
    values below the first boundary and NULLs, the last takes the rest.
    """
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    preds = []
    bounds = sorted(set(boundaries))
    if not bounds:
        return ("1 = 1",)
    preds.append(f"({column} < {q(bounds[0])} OR {column} IS NULL)")
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"({column} >= {q(lo)} AND {column} < {q(hi)})")
    preds.append(f"({column} >= {q(bounds[-1])})")
    return tuple(preds)


def read_table(spark: SparkSession, source: TableSource) -> DataFrame:
    """Load every row of a table with its declared types, split into parallel reads."""
    if source.fmt == "jdbc":
        opts = dict(source.options)
        opts.setdefault("fetchsize", str(source.fetch_size))
        if source.range_predicates:
            url = opts.pop("url")
            table = opts.pop("dbtable", None) or f"({opts.pop('query')}) q"
            return spark.read.jdbc(url, table, predicates=list(source.range_predicates),
                                   properties=opts)
        reader = spark.read.format("jdbc").options(**opts)
        if source.partition_column:
            reader = (reader.option("partitionColumn", source.partition_column)
                      .option("lowerBound", str(source.lower_bound))
                      .option("upperBound", str(source.upper_bound))
                      .option("numPartitions", str(source.num_partitions or 8)))
        return reader.load()
    reader = spark.read.format(source.fmt).options(**source.options)
    return reader.load(source.path)


def parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when nothing is stored there; any other read error is raised.

    The folder is looked up first, as a failed read would make listeners of the session log it.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def observed_load(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row-count observation to a load; read it after the first action.

    The observation records the count without a second pass over the data.
    """
    obs = Observation(f"load_{name}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
