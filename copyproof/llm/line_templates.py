"""Drop recurring lines of documents by their templates, as log parsers find them.

A tree of fixed depth sorts lines by their number of tokens and their leading tokens;
tokens with digits count as variable.  Within a leaf, a line's template is made of those of
its tokens that most documents have at their places, so that a leaf splits into as many
templates as it holds.  Another word may only vary if nearly all words around it are
constant: sentences that open alike, such as "I do not know." and "I do not care.", are no
template.  Lines too short for a template, or with too few constant words, must recur word
for word.

A line that many documents contain is boilerplate.  Copies of a document count as one
document together: when most of a text recurs in ``n`` documents, each of them counts as
``1 / n``.  Lines that recur only because whole documents were copied thus stay, and are
left to document-level deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copyproof.session import checkpoint_root

#: Tables of hashes up to this number of rows are sent to every task; larger ones are joined by shuffling.
SENT_ROWS = 1_000_000


def _sent(table: DataFrame) -> DataFrame:
    """The table, written once, and marked for sending if it is small."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def _masked(text: Column) -> Column:
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"[^\s0-9]*+[0-9]\S*+", "<*>")).otherwise(text)


def _lines(docs: DataFrame, depth: int, min_tokens: int) -> DataFrame:
    """Lines that are not blank: ``id``, ``place``, ``text``, its hash ``line``, and ``leaf``; a short line is its own leaf."""
    tokens = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    return (docs.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
            .withColumn("text", F.trim("text", F.lit(" \t\r"))).where("text != ''")
            .withColumn("line", F.xxhash64("text")).withColumn("n", tokens)
            .withColumn("leaf", F.when(F.col("n") < min_tokens, F.col("line"))
                        .otherwise(F.xxhash64("n", _masked(F.substring_index("text", " ", depth))))))


def _templates(lines: DataFrame, min_documents: int, depth: int, min_tokens: int, similar: float) -> DataFrame:
    """``line`` and ``template`` of distinct ``lines`` (line, leaf, text, documents) that have enough constant tokens."""
    def words(tokens: Column | str) -> Column:
        return F.size(F.filter(tokens, lambda t: t != "<*>"))

    lines = (lines.withColumn("tokens", F.split(_masked(F.col("text")), " "))
             .where((F.size("tokens") >= min_tokens) & (2 * words("tokens") >= F.size("tokens")))
             .withColumn("wanted", F.ceil(similar * words("tokens") - 1e-9).cast("int") - words(F.slice("tokens", 1, depth))))
    tokens = (lines.where("wanted > 0").select("leaf", "line", "documents", F.posexplode("tokens").alias("at", "token"))
              .where((F.col("at") >= depth) & (F.col("token") != "<*>")))
    common = (tokens.groupBy("leaf", "at", "token").agg(F.round(F.sum("documents"), 6).alias("n"))
              .where(F.col("n") >= min_documents))
    ranked = (tokens.join(common, ["leaf", "at", "token"]).groupBy("line")
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "at"))).alias("ranked")))
    places = F.transform(F.slice("ranked", 1, F.greatest("wanted", F.lit(0))), lambda r: r["at"])
    template = F.transform("tokens", lambda t, i: F.when((i < depth) | F.array_contains("constant", i), t).otherwise("<*>"))
    return (lines.join(ranked, "line", "left").where("wanted <= 0 or size(ranked) >= wanted")
            .withColumn("constant", F.coalesce(places, F.array().cast("array<int>")))
            .select("line", F.array_join(template, " ").alias("template")))


def recurring_lines(docs: DataFrame, min_documents: int = 5, depth: int = 3, min_tokens: int = 4,
                    similar: float = 0.9, own: float = 0.3) -> DataFrame:
    """Places of boilerplate in ``docs`` (id, text): ``id``, ``places`` and ``templates``, for documents with any.

    ``min_tokens``: lines with fewer tokens must recur word for word.
    ``similar``: share of its words without digits that a line must have in common with others of its
    template; at least half of its tokens must be such words.
    ``own``: share of a text that must recur in fewer documents for it to be no copy of them.
    """
    lines = _lines(docs, depth, min_tokens)
    placed = lines.select("id", "place", "line", "leaf", F.length("text").alias("size")).checkpoint()
    held = placed.groupBy("id", "line", "leaf").agg(F.sum("size").alias("size"))
    shared = _sent(held.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    copies = (held.join(shared, "line", "left").groupBy("id")
              .agg(F.percentile(F.coalesce("n", F.lit(1)), F.lit(own), F.col("size")).alias("copies")))
    held = held.join(copies, "id").select("id", "line", "leaf", (1 / F.col("copies")).alias("part")).checkpoint()

    documents = F.round(F.sum("part"), 6).alias("documents")
    leaves = _sent(held.groupBy("leaf").agg(documents).where(F.col("documents") >= min_documents).select("leaf"))
    known = (lines.select("leaf", "line", "text").join(leaves, "leaf").distinct()
             .join(held.join(leaves, "leaf").groupBy("line").agg(documents), "line").checkpoint())
    templates = _templates(known, min_documents, depth, min_tokens, similar).checkpoint()
    keys = _sent(templates.select("line", F.xxhash64("template").alias("key")))
    spread = (held.join(keys, "line").select("id", "key", "part").distinct().groupBy("key").agg(documents)
              .where(F.col("documents") >= min_documents))
    found = templates.join(spread, F.xxhash64("template") == F.col("key"), "left_semi")
    exact = known.where(F.col("documents") >= min_documents).join(found, "line", "left_anti")
    found = _sent(found.unionByName(exact.select("line", F.col("text").alias("template"))))
    return (placed.join(found, "line").groupBy("id")
            .agg(F.collect_set("place").alias("places"), F.collect_set("template").alias("templates")))


def without_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            count_column: str | None = "n_dropped", **thresholds: float) -> DataFrame:
    """All columns of ``docs`` with boilerplate lines taken out of the text, and how many went in ``count_column``.

    Missing texts stay missing, and a text of boilerplate only becomes empty; no row is
    dropped.  Rows that share an id count as one document.  Rows without an id stay whole.
    A column that is named like ``count_column`` is replaced; without a name, no count is added.
    Lines are separated by line feeds; see ``recurring_lines`` for the thresholds.
    """
    checkpoint_root(docs.sparkSession)
    found = recurring_lines(docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")), **thresholds)
    joined = docs.alias("d").join(found.alias("f"), F.col(f"d.{id_column}") == F.col("f.id"), "left")
    text, places = F.col(f"d.{text_column}"), F.col("f.places")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(places, i)), "\n")
    columns = {c: F.col(f"d.`{c}`") for c in docs.columns} | {text_column: F.when(places.isNull(), text).otherwise(rest)}
    if count_column:
        columns[count_column] = F.coalesce(F.size(places), F.lit(0))
    return joined.select(*[column.alias(name) for name, column in columns.items()])
