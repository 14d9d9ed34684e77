"""Jobs that evaluate the legacy dialect's functions on the project's tables.

They check that rewritten jobs keep the source system's results: NULL helpers
on staff amounts, string helpers on registry addresses, regex helpers and
identifier normalisation on raw tax ids, date arithmetic and masks on message
headers, and the address reload built from them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.functions import legacy as lg
from copyproof.operators.movement import replace_table
from copyproof.session import work_dir
from copyproof.sources.runstore import append_audit
from copyproof.sources.tables import parquet_table

BATCH_TIME = _dt.datetime(2025, 1, 1)


def null_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """ZEROIFNULL, NULLIFZERO, NVL and COALESCE on staff amounts."""
    s = parquet_table(spark, base_dir, "staff_source")
    zero = F.lit(0).cast("decimal(9,2)")
    return s.select(
        "emp_no",
        lg.zero_if_null(F.col("bonus"), "decimal(9,2)").alias("bonus_or_zero"),
        lg.null_if_zero(F.col("comm")).alias("comm_or_null"),
        lg.nvl(F.col("phone_no"), F.lit("none")).alias("phone_or_none"),
        F.coalesce(F.col("comm"), F.col("bonus"), zero).alias("first_amount"))


NULL_FUNCTIONS_SQL = """
SELECT emp_no, COALESCE(bonus, 0)::DECIMAL(9,2) AS bonus_or_zero, NULLIF(comm, 0) AS comm_or_null,
       COALESCE(phone_no, 'none') AS phone_or_none, COALESCE(comm, bonus, 0)::DECIMAL(9,2) AS first_amount
FROM staff_source
"""


def string_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """POSITION, TRIM, OREPLACE, SUBSTR, LPAD, LENGTH and concatenation on addresses."""
    r = parquet_table(spark, base_dir, "registry_periods")
    pc = F.col("postcode")
    no_blanks = lg.oreplace(pc, " ", None)
    return r.select(
        "entity_no", "postcode",
        lg.position(" ", pc).alias("space_pos"),
        F.trim(pc).alias("trimmed"),
        no_blanks.alias("no_blanks"),
        F.substring(no_blanks, 1, 4).alias("first4"),
        lg.lpad_cut(F.trim(F.col("house_number")), 5, "0").alias("house_padded"),
        F.length(pc).alias("n_chars"),
        F.concat(F.col("city"), F.lit("/"), F.col("street")).alias("place"))


STRING_FUNCTIONS_SQL = """
SELECT entity_no, postcode, CAST(strpos(postcode, ' ') AS INTEGER) AS space_pos,
       trim(postcode, ' ') AS trimmed, replace(postcode, ' ', '') AS no_blanks,
       substr(replace(postcode, ' ', ''), 1, 4) AS first4,
       CASE WHEN house_number IS NULL THEN NULL
            WHEN length(trim(house_number, ' ')) >= 5 THEN substr(trim(house_number, ' '), 1, 5)
            ELSE lpad(trim(house_number, ' '), 5, '0') END AS house_padded,
       CAST(length(postcode) AS INTEGER) AS n_chars, city || '/' || street AS place
FROM registry_periods
"""


def regex_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """REGEXP_SIMILAR as 0/1 and the position after ``NL`` on distinct raw tax ids."""
    f = parquet_table(spark, base_dir, "entity_feed").select("entity_id").distinct()
    return f.select("entity_id",
                    lg.regexp_similar(F.col("entity_id"), ".*[0-9]{9}.*").alias("has_nine_digits"),
                    lg.position_after(F.col("entity_id"), "NL").alias("after_nl"))


REGEX_FUNCTIONS_SQL = """
SELECT entity_id, CASE WHEN regexp_full_match(entity_id, '(?s).*[0-9]{9}.*') THEN 1 ELSE 0 END AS has_nine_digits,
       CAST(CASE WHEN strpos(entity_id, 'NL') > 0 THEN strpos(entity_id, 'NL') + 2 ELSE 0 END AS INTEGER) AS after_nl
FROM (SELECT DISTINCT entity_id FROM entity_feed)
"""


def date_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADD_MONTHS, second intervals, EXTRACT(YEAR) and quarter starts on receipt times."""
    h = parquet_table(spark, base_dir, "msg_header")
    ts = F.col("received_at")
    return h.select(
        "message_id", "received_at",
        lg.add_months_clamped(F.to_date(ts), 3).alias("due_date"),
        lg.minus_seconds(ts, 1).alias("closed_at"),
        F.year(ts).alias("received_year"),
        lg.add_months_clamped(lg.quarter_start(ts), -12).alias("quarter_start"))


DATE_ARITHMETIC_SQL = """
SELECT message_id, received_at, CAST(CAST(received_at AS DATE) + INTERVAL 3 MONTH AS DATE) AS due_date,
       received_at - INTERVAL 1 SECOND AS closed_at, CAST(year(received_at) AS INTEGER) AS received_year,
       CAST(date_trunc('quarter', received_at) - INTERVAL 1 YEAR AS DATE) AS quarter_start
FROM msg_header
"""


def date_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and calendar month and year boundaries crossed from birth to hire."""
    s = parquet_table(spark, base_dir, "staff_source")
    b, h = F.col("birth_date"), F.col("hire_date")
    return s.select("emp_no", F.datediff(h, b).alias("days"),
                    lg.months_crossed(b, h).alias("months"), lg.years_crossed(b, h).alias("years"))


DATE_DIFFERENCE_SQL = """
SELECT emp_no, CAST(hire_date - birth_date AS INTEGER) AS days,
       CAST((year(hire_date) - year(birth_date)) * 12 + month(hire_date) - month(birth_date) AS INTEGER) AS months,
       CAST(year(hire_date) - year(birth_date) AS INTEGER) AS years
FROM staff_source
"""


def parse_and_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """TO_CHAR with legacy masks, TO_TIMESTAMP back, and a safe number read from text."""
    h = parquet_table(spark, base_dir, "msg_header")
    text = lg.to_char(F.col("received_at"), "YYYY-MM-DD HH24:MI:SS")
    return h.select("message_id", text.alias("received_text"),
                    lg.to_char(F.col("period"), "DD-MM-YYYY").alias("period_text"),
                    lg.to_timestamp_masked(text, "YYYY-MM-DD HH24:MI:SS").alias("parsed_back"),
                    lg.digits_as_int(F.col("message_id"), 3, 4).alias("id_year"))


PARSE_AND_FORMAT_SQL = """
SELECT message_id, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS received_text,
       strftime(period, '%d-%m-%Y') AS period_text, date_trunc('second', received_at) AS parsed_back,
       CASE WHEN regexp_full_match(substr(message_id, 3, 4), '[0-9]{4}') THEN CAST(substr(message_id, 3, 4) AS INTEGER) END AS id_year
FROM msg_header
"""


def normalize_identifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-character identifiers from distinct raw tax ids and countries."""
    f = parquet_table(spark, base_dir, "entity_feed").select("entity_id", "country").distinct()
    return f.select("entity_id", "country",
                    lg.normalize_identifier(F.col("entity_id"), F.col("country")).alias("clean_id"))


def _noise_sql(col: str) -> str:
    out = col
    for n in lg.TAX_ID_NOISE:
        out = f"replace({out}, '{n.replace(chr(39), chr(39) * 2)}', '')"
    return out


NORMALIZE_IDENTIFIER_SQL = f"""
WITH d AS (SELECT DISTINCT entity_id, country FROM entity_feed),
c AS (SELECT entity_id, country, {_noise_sql('entity_id')} AS c FROM d),
p AS (SELECT *, length(c) AS n, strpos(c, 'NL') AS nl, strpos(c, 'B') AS b, strpos(c, 'V') AS v,
             strpos(c, 'L0') AS l0, strpos(c, '(') AS br FROM c)
SELECT entity_id, country,
  CASE WHEN n >= 11 AND nl > 0 THEN substr(c, nl + 2, 9)
       WHEN n >= 12 AND b > 9 THEN substr(c, b - 9, 9)
       WHEN n >= 10 AND v > 9 THEN substr(c, v - 9, 9)
       WHEN n >= 10 AND l0 > 9 THEN substr(c, l0 - 9, 9)
       WHEN n = 11 AND starts_with(c, '00') THEN substr(c, 3, 9)
       WHEN n = 9 AND (starts_with(c, '8') OR starts_with(c, '00')) THEN c
       WHEN (n = 8 AND starts_with(c, '0')) OR n = 7 THEN lpad(c, 9, '0')
       WHEN country = 'AT' AND length(entity_id) = 11 AND ends_with(entity_id, '.0') THEN substr(entity_id, 1, 9)
       WHEN country = 'AT' AND length(entity_id) = 9 AND ends_with(entity_id, '.0') THEN '00' || substr(entity_id, 1, 7)
       WHEN n >= 10 AND br > 9 THEN substr(c, br - 9, 9)
  END AS clean_id
FROM p
"""


def composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address keys from postcode, house number and suffix without blanks."""
    r = parquet_table(spark, base_dir, "registry_periods")
    return r.select("entity_no", "postcode", "house_number", "suffix",
                    lg.composite_key(F.col("postcode"), F.col("house_number"), F.col("suffix"))
                    .alias("address_key"))


_KEY_SQL = """CASE WHEN trim(postcode, ' ') <> '' THEN replace(trim(postcode, ' ') || '&' ||
  COALESCE(trim(house_number, ' '), '') || '&' || COALESCE(trim(suffix, ' '), ''), ' ', '') END"""

COMPOSITE_KEY_SQL = f"""
SELECT entity_no, postcode, house_number, suffix, {_KEY_SQL} AS address_key FROM registry_periods
"""


def recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country and municipality codes from registry location codes by bands."""
    r = parquet_table(spark, base_dir, "registry_periods")
    loc = F.col("location_code")
    return r.select("entity_no", "location_code",
                    lg.land_code(loc, F.col("postcode"), F.col("city")).alias("land_code"),
                    lg.municipality_code(loc).alias("municipality_code"))


_LAND_SQL = """CASE WHEN location_code >= 5000 THEN location_code
       WHEN location_code < 5000 AND location_code <> 0 THEN 6030
       WHEN (location_code IS NULL OR location_code = 0) AND (postcode IS NOT NULL OR city IS NOT NULL) THEN 6030
       ELSE 0 END"""
_MUNI_SQL = "CASE WHEN location_code < 5000 AND location_code <> 0 THEN location_code ELSE 0 END"

RECODE_SQL = f"""
SELECT entity_no, location_code, {_LAND_SQL} AS land_code, {_MUNI_SQL} AS municipality_code
FROM registry_periods
"""


def address_rows(registry: DataFrame, batch_time: _dt.datetime) -> DataFrame:
    """The address table's rows from the live registry rows (sentinel end date)."""
    live = registry.filter(F.col("end_date") == F.lit(_dt.date(9999, 12, 31)))
    loc = F.col("location_code")
    return live.select(
        "entity_no",
        lg.composite_key(F.col("postcode"), F.col("house_number"), F.col("suffix")).alias("address_key"),
        "postcode", F.trim(F.col("house_number")).alias("house_number"), "suffix",
        lg.land_code(loc, F.col("postcode"), F.col("city")).alias("land_code"),
        lg.municipality_code(loc).alias("municipality_code"), "city",
        F.lit(batch_time).cast("timestamp_ntz").alias("loaded_at"))


def reload_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully reload the address table from the live registry rows and log the run."""
    root = work_dir(spark, "reload_addresses")
    rows = address_rows(parquet_table(spark, base_dir, "registry_periods"), BATCH_TIME)
    target, n = replace_table(spark, rows, root, "addresses")
    append_audit(spark, root, "reload_addresses", "reload_addresses", "full_load", "addresses", n, "OK")
    return target


RELOAD_ADDRESSES_SQL = f"""
SELECT entity_no, {_KEY_SQL} AS address_key, postcode, trim(house_number, ' ') AS house_number, suffix,
       {_LAND_SQL} AS land_code, {_MUNI_SQL} AS municipality_code, city,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM registry_periods WHERE end_date = DATE '9999-12-31'
"""
