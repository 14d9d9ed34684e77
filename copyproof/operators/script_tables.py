"""Tables that legacy scripts read and write, and procedures they call.

A script is cut into statements and these into words: literals and comments are left
out and a name with its schema is one word.  What a name is used for follows from the
word that leads to it and from the words before that in its bracket.  Neighbours are
looked up in the statement's own words; only brackets, words that begin or end a query or
a list of tables, and words that lead to a name become rows, for running windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Literal, comment, quoted name, word or any other character, from left to right.
WORD = r"""'(?:[^']|'')*+'?|--[^\n]*|/\*[\s\S]*?(?:\*/|\z)|"[^"]*"?|[\p{L}\p{N}_$#]+|[^\s]"""
BETWEEN = "\x01"

# Words that end a list of tables.
LIST_ENDS = ["WHERE", "GROUP", "ORDER", "HAVING", "QUALIFY", "UNION", "EXCEPT", "INTERSECT", "MINUS", "SET", "SELECT",
             "SEL", "SAMPLE", "WHEN", "DO", "WITH", "VALUES", "FETCH", "THEN", "LIMIT", "WINDOW"]
# Words that may follow a table without being its alias.
NOT_ALIASES = [*LIST_ENDS, "ON", "JOIN", "INNER", "LEFT", "RIGHT", "FULL", "CROSS", "NATURAL", "OUTER", "USING", "FROM"]
# Words that may lead to a table or procedure.
LEADING = ["FROM", "JOIN", "USING", ",", "INTO", "TABLE", "UPDATE", "CALL"]
# A name with its schema.
NAME = r'[\p{L}\p{N}_$#"]\.[\p{L}\p{N}_$#"]'


def statement_words(scripts: DataFrame, id_col: str = "script_id", text_col: str = "text") -> DataFrame:
    """One row per statement that names anything with its schema: script, ``statement``, ``words`` in upper case.

    Each script has an id of its own; a NULL text has no statements.  Quoted names keep
    their quotes, so that none is taken for a keyword.
    """
    words = F.filter(F.regexp_extract_all(F.col(text_col), F.lit(WORD), 0), lambda w: ~w.rlike(r"\A(?:'|--|/\*)"))
    line = F.array_join(F.transform(words, lambda w: F.upper(F.translate(w, BETWEEN, " "))), BETWEEN)
    named = F.regexp_replace(line, rf'(?<=[\p{{L}}\p{{N}}_$#"]){BETWEEN}\.{BETWEEN}(?=[\p{{L}}\p{{N}}_$#"])', ".")
    statements = F.split(named, rf"(?:\A|{BETWEEN});(?={BETWEEN}|\z)")
    return (scripts.select(id_col, F.posexplode(statements).alias("statement", "_text")).where(F.col("_text").rlike(NAME))
            .select(id_col, "statement", F.array_remove(F.split("_text", BETWEEN), "").alias("words")))


def _unquoted(name: Column) -> Column:
    return F.translate(name, '"', "")


def leading_words(statements: DataFrame) -> DataFrame:
    """One row per word that bears on which tables a statement names, with the name that it leads to.

    ``pos`` orders the words.  ``usage`` is what the word makes of ``name``, as far as
    its neighbours tell, and ``updated`` whether an ``UPDATE`` writes ``name`` by its alias.
    ``after_list`` marks a bracket that ``FROM`` or ``JOIN`` leads to.
    """
    keys = [c for c in statements.columns if c != "words"]
    placed = F.transform("words", lambda w, i: F.struct(i.alias("pos"), w.alias("word")))
    # A word leads to a name across opening brackets, so the others are also counted without these.
    others = F.transform(F.filter("placed", lambda w: w.word != "("), lambda w, i: F.struct(w.pos, w.word, i.alias("nth")))
    aliases = F.transform(F.filter("words", lambda w, i: F.get("words", i - 1) == "UPDATE"), _unquoted)

    def bracket(w: Column, i: Column) -> Column:
        no_name = [F.lit(None).cast(kind).alias(c) for c, kind in (("usage", "string"), ("name", "string"), ("updated", "boolean"))]
        return F.struct(w.pos, w.word, F.get("others", w.pos - i - 1).word.isin("FROM", "JOIN").alias("after_list"), *no_name)

    def other(w: Column) -> Column:
        word, before, following = w.word, F.get("words", w.pos - 1), F.get("others", w.nth + 1)
        creates = F.greatest(*[F.get("words", w.pos - n) == "CREATE" for n in range(1, 5)])
        usage = (F.when((word == "FROM") & (before == "DELETE"), "write").when(word.isin("FROM", "JOIN", "USING", ","), "read")
                 .when((word == "UPDATE") | ((word == "INTO") & before.isin("INSERT", "MERGE")) | ((word == "TABLE") & creates), "write")
                 .when(word == "CALL", "call"))
        after = F.get("words", following.pos + 1)
        alias = F.when(after == "AS", F.get("words", following.pos + 2)).otherwise(after)
        updated = ~alias.isin(NOT_ALIASES) & F.array_contains("aliases", _unquoted(alias))
        is_name = following.word.rlike(NAME)
        return F.struct(w.pos, word, F.lit(None).cast("boolean").alias("after_list"), F.when(is_name, usage).alias("usage"),
                        F.when(is_name, _unquoted(following.word)).alias("name"), F.when(is_name, updated).alias("updated"))

    leading = F.transform(F.filter("others", lambda w: w.word.isin(")", *LEADING, *LIST_ENDS)), other)
    telling = F.filter(leading, lambda w: w.word.isin(")", "FROM", "JOIN", "USING", *LIST_ENDS) | w.usage.isNotNull())
    brackets = F.transform(F.filter("placed", lambda w: w.word == "("), bracket)
    in_order = (statements.select("*", placed.alias("placed"), aliases.alias("aliases")).select("*", others.alias("others"))
                .select(*keys, F.sort_array(F.concat(brackets, telling)).alias("telling")))

    def holds_any(w: Column, i: Column) -> Column:
        empty = ((w.word == "(") & (F.get("telling", i + 1).word == ")")) | ((w.word == ")") & (F.get("telling", i - 1).word == "("))
        return ~F.coalesce(empty, F.lit(False))

    # Brackets without such words, like those of most function calls, change nothing.
    names_any = F.exists("telling", lambda w: w.usage.isNotNull())
    return in_order.select(*keys, F.inline(F.when(names_any, F.filter("telling", holds_any))))


def _latest(value: Column, window) -> Column:
    return F.last(value, ignorenulls=True).over(window)


def script_objects(scripts: DataFrame, id_col: str = "script_id", text_col: str = "text") -> DataFrame:
    """One row per script, ``object_name`` and ``usage`` (``read``, ``write`` or ``call``).

    Only names with a schema count, in upper case and without quotes.  ``FROM`` names
    tables at the top of a statement and in brackets that hold a query, not in those
    of a function.  An update of an alias writes the table behind it.
    """
    word, statement = F.col("word"), [id_col, "statement"]
    so_far = Window.partitionBy(*statement).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    in_bracket = Window.partitionBy(*statement, "depth").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    depth = F.count_if(word == "(").over(so_far) - F.count_if(word == ")").over(so_far)
    words = leading_words(statement_words(scripts, id_col, text_col)).withColumn("depth", depth).where(word != ")")

    # A comma leads to another table while the last of these words in its bracket opened a list.
    names_tables = word.isin("JOIN", "USING") | ((word == "FROM") & F.col("in_query"))
    opens = F.when(names_tables | F.col("after_list"), True).when(word.isin("(", *LIST_ENDS), False)
    words = words.withColumn("in_query", F.coalesce(_latest(F.when(word.isin("(", "SELECT", "SEL"), word != "("), in_bracket), F.lit(True)))
    words = words.withColumn("in_list", F.coalesce(_latest(opens, in_bracket), F.lit(False)))
    named = words.where(F.col("usage").isNotNull() & F.when(word == "FROM", F.col("in_query")).when(word == ",", F.col("in_list")).otherwise(True))
    usages = F.array("usage", F.when(F.col("updated") & (F.col("usage") != "call"), "write"))
    return named.select(id_col, F.col("name").alias("object_name"), F.explode(F.array_compact(usages)).alias("usage")).distinct()
