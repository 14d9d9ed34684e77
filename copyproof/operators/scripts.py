"""Jobs over a corpus of legacy SQL scripts: one row per script, text in a column.

Everything here is built from Spark's regular-expression and array functions,
so it runs in the JVM next to the data, and nothing parses SQL.  A script is
cut into tokens with one left-to-right regular expression (quoted literal,
double-quoted name, line comment, block comment, or other text); the regex
engine's leftmost match gives the scanning order, so a ``--`` inside a literal
is never a comment and a quote inside a comment never opens a literal.
Rewrites and whitespace changes then apply only to the "other text" tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens: single-quoted literal (doubled quotes inside), double-quoted name,
# line comment, block comment (not nested), a run of other text (a - or / in
# it never starts a comment).
# The possessive repeats never back up, which keeps long texts off the stack.
TOKEN = r"""'(?:[^']|'')*+'?|"[^"]*"?|--[^\n]*|/\*[\s\S]*?(?:\*/|\z)|(?:[^'"/-]|-(?!-)|/(?!\*))++"""
LITERAL_TOKEN = r"""'(?:[^']|'')*+'?|"[^"]*"?|[^'"]+"""


def _is_literal(t: Column) -> Column:
    return t.startswith("'") | t.startswith('"')


def _is_comment(t: Column) -> Column:
    return t.startswith("--") | t.startswith("/*")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer partitions than the cluster.

    Regex work on long texts is CPU-bound, so a corpus stored in a few files
    would otherwise run on a few cores; the round-robin shuffle moves only
    the text column once.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def tokens(text: Column) -> Column:
    """The script cut into literal, name, comment and other-text tokens, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def strip_comments(text: Column) -> Column:
    """The text without comments; literals and everything else unchanged."""
    return F.array_join(F.filter(tokens(text), lambda t: ~_is_comment(t)), "")


def collapse_blanks(text: Column) -> Column:
    """Every run of blanks, tabs and line ends outside literals made one blank."""
    parts = F.regexp_extract_all(text, F.lit(LITERAL_TOKEN), 0)
    return F.array_join(F.transform(parts, lambda t: F.when(_is_literal(t), t).otherwise(
        F.regexp_replace(t, r"[ \t\r\n]+", " "))), "")


def clean_text(text: Column) -> Column:
    """Comments removed, blanks collapsed outside literals, byte-order mark dropped, trimmed."""
    no_bom = F.regexp_replace(text, r"^\x{FEFF}", "")
    return F.trim(collapse_blanks(strip_comments(no_bom)))


def _word(w: str) -> str:
    return rf"(?i)\b{w}\b"


def classify(path: Column, text: Column) -> list[Column]:
    """Dialect and vendor flags of a script (words whole, any case, anywhere in the text)."""
    bteq = (F.lower(path).rlike(r"\.(bteq|btq)$") | text.rlike(r"(?im)^\.logon"))
    vendor = text.rlike(r"(?i)\b(SEL|QUALIFY|VOLATILE|ZEROIFNULL|NULLIFZERO|OREPLACE|CSUM|BYTEINT)\b")
    dialect = F.when(bteq, F.lit("bteq")).when(vendor, F.lit("teradata")).otherwise(F.lit("ansi"))
    return [dialect.alias("dialect"),
            F.regexp_count(text, F.lit(_word("SEL"))).cast("int").alias("n_sel"),
            text.rlike(_word("QUALIFY")).alias("has_qualify"),
            text.rlike(r"(?i)\bCOLLECT\s+(STATISTICS|STATS)\b").alias("has_statistics"),
            text.rlike(_word("BYTEINT")).alias("has_vendor_type")]


# Vendor error codes and their standard SQLSTATE values; any other code is 58004.
ERROR_CODE_STATES = {
    -5522: "42704", -204: "42704",
    3706: "42601", -3706: "42601", -104: "42601",
    -2616: "22012",
    -7547: "42884", -440: "42884",
    -2603: "23505", -803: "23505",
    -407: "23502",
    -433: "22001",
    -911: "40001",
    100: "02000",
    0: "00000",
}
UNKNOWN_STATE = "58004"
ERROR_CODE_TEST = r"(?i)SQLCODE\s*=\s*(-?[0-9]+)(?![A-Za-z0-9])"


def sqlstate_of(code: Column) -> Column:
    """The SQLSTATE for a vendor code given as text; unknown codes give 58004."""
    mapping = F.create_map(*[x for k, v in ERROR_CODE_STATES.items() for x in (F.lit(k), F.lit(v))])
    value = code.try_cast("bigint")
    return F.coalesce(F.try_element_at(mapping, value), F.lit(UNKNOWN_STATE))


def error_codes(scripts: DataFrame, id_col: str = "script_id", text_col: str = "text") -> DataFrame:
    """One row per ``SQLCODE = n`` test, in text order, with the mapped SQLSTATE."""
    codes = F.regexp_extract_all(F.col(text_col), F.lit(ERROR_CODE_TEST), 1)
    return (scripts.select(id_col, F.posexplode(codes).alias("pos", "code"))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("occurrence"), "code",
                    sqlstate_of(F.col("code")).alias("sqlstate")))


# Constructs that need manual review: (check, severity, pattern on one line, advice).
REVIEW_CHECKS = [
    ("qualify", "warning", r"(?i)\bQUALIFY\b",
     "Rewrite QUALIFY as a ranked subquery filtered on the rank."),
    ("volatile_table", "warning", r"(?i)\bVOLATILE\s+TABLE\b",
     "Use a declared global temporary table."),
    ("statistics", "info", r"(?i)\bCOLLECT\s+(STATISTICS|STATS)\b",
     "Statistics are gathered by the target's own runstats; remove the statement."),
    ("row_limit", "warning", r"(?i)\b(TOP|SAMPLE)\s+[0-9]+",
     "Move the row limit to FETCH FIRST n ROWS ONLY at the end of the query."),
    ("running_sum", "warning", r"(?i)\bCSUM\s*\(",
     "Replace CSUM with SUM(...) OVER (ORDER BY ... ROWS UNBOUNDED PRECEDING)."),
    ("logon", "error", r"(?i)^\.LOGON",
     "Session commands belong to the scheduler, not the procedure; never keep credentials in code."),
    ("transaction", "info", r"(?i)((^|;)\s*(BT|ET)\s*;|\bBEGIN\s+TRANSACTION\b|\bEND\s+TRANSACTION\b)",
     "Transactions are implicit in the procedure; use COMMIT where a boundary is needed."),
]


def findings(scripts: DataFrame, id_col: str = "script_id", text_col: str = "text") -> DataFrame:
    """One row per (script, line, check) that matches, with real 1-based line numbers."""
    lines = scripts.select(id_col, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("pos", "line"))
    line = F.regexp_replace(F.col("line"), "\r$", "")
    hits = F.array(*[F.when(line.rlike(p), F.struct(F.lit(n).alias("check"), F.lit(s).alias("severity"),
                                                    F.lit(a).alias("advice")))
                     for n, s, p, a in REVIEW_CHECKS])
    return (lines.select(id_col, (F.col("pos") + 1).cast("int").alias("line"),
                         F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .select(id_col, "line", "h.check", "h.severity", "h.advice"))


def conversion_report(scripts: DataFrame, found: DataFrame, codes: DataFrame,
                      id_col: str = "script_id") -> DataFrame:
    """Per script: findings by severity, error codes mapped or unknown, and a status."""
    f = found.groupBy(id_col).agg(
        F.count_if(F.col("severity") == "error").cast("int").alias("n_errors"),
        F.count_if(F.col("severity") == "warning").cast("int").alias("n_warnings"),
        F.count_if(F.col("severity") == "info").cast("int").alias("n_infos"))
    c = codes.groupBy(id_col).agg(
        F.count(F.lit(1)).cast("int").alias("n_codes"),
        F.count_if(F.col("sqlstate") == UNKNOWN_STATE).cast("int").alias("n_unknown_codes"))
    j = scripts.select(id_col).join(f, id_col, "left").join(c, id_col, "left").fillna(
        0, ["n_errors", "n_warnings", "n_infos", "n_codes", "n_unknown_codes"])
    status = (F.when(F.col("n_errors") > 0, F.lit("error"))
              .when((F.col("n_warnings") > 0) | (F.col("n_unknown_codes") > 0), F.lit("warning"))
              .otherwise(F.lit("converted")))
    return j.select(id_col, "n_errors", "n_warnings", "n_infos", "n_codes", "n_unknown_codes",
                    status.alias("status"))


# Ordered rewrite rules to the target dialect: (family, rule, pattern, replacement).
# They apply to text outside literals and comments only; constructs with no
# safe textual rewrite (QUALIFY, TOP, CSUM, nested NULL helpers) are left as
# they are and reported by ``findings``.
REWRITE_RULES = [
    ("header", "replace_procedure", r"(?i)\b(CREATE\s+(OR\s+REPLACE\s+)?|REPLACE\s+)PROCEDURE\b",
     "CREATE OR REPLACE PROCEDURE"),
    ("header", "sql_security", r"(?i)\bSQL[ \t]+SECURITY[ \t]+INVOKER\b[ \t]*", ""),
    ("blocks", "end_procedure", r"(?i)\bEND\s+PROCEDURE\b", "END"),
    ("blocks", "transaction_begin", r"(?i)(^|;)(\s*)(BT|BEGIN\s+TRANSACTION)\s*;", "$1$2/* $3; */"),
    ("blocks", "transaction_end", r"(?i)(^|;)(\s*)(ET|END\s+TRANSACTION)\s*;", "$1$2COMMIT;"),
    ("session", "logon", r"(?im)^\.LOGON\b[^\n]*", "-- session logon removed"),
    ("session", "dot_command", r"(?im)^\.(SET|QUIT|EXIT|LOGOFF)\b[^\n]*", "-- session command removed"),
    ("variables", "host_colon", r"(?<![:\w]):([A-Za-z_][A-Za-z0-9_]*)\b", "$1"),
    ("error_codes", "sqlcode_test", r"(?i)\bSQLCODE\s*=\s*(-?[0-9]+)(?![A-Za-z0-9])", "SQLSTATE = '{state}'"),
    ("temporary_tables", "volatile", r"(?i)\bCREATE\s+(MULTISET\s+|SET\s+)?VOLATILE\s+TABLE\b",
     "DECLARE GLOBAL TEMPORARY TABLE"),
    ("functions", "nvl", r"(?i)\bNVL\s*\(", "COALESCE("),
    ("functions", "oreplace", r"(?i)\bOREPLACE\s*\(", "REPLACE("),
    ("functions", "characters", r"(?i)\bCHARACTERS\s*\(", "LENGTH("),
    ("functions", "random", r"(?i)\bRANDOM\s*\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*\)",
     "($1 + FLOOR(RAND() * ($2 - ($1) + 1)))"),
    ("types", "byteint", r"(?i)\bBYTEINT\b", "SMALLINT"),
    ("shorthand", "sel", r"(?i)\bSEL\b", "SELECT"),
    ("no_equivalent", "statistics", r"(?i)\bCOLLECT\s+(STATISTICS|STATS)\b[^;]*;", "/* statistics removed */"),
]


def _apply_rule(t: Column, pattern: str, replacement: str) -> Column:
    if "{state}" not in replacement:
        return F.regexp_replace(t, pattern, replacement)
    out = t
    for code, state in ERROR_CODE_STATES.items():
        specific = pattern.replace("(-?[0-9]+)", f"({code})" if code >= 0 else f"(\\{code})")
        out = F.regexp_replace(out, specific, replacement.format(state=state))
    out = F.regexp_replace(out, pattern, replacement.format(state=UNKNOWN_STATE))
    return F.when(t.rlike(pattern), out).otherwise(t)


def _plain(t: Column) -> Column:
    return ~_is_literal(t) & ~_is_comment(t)


def _in_plain_text(pattern: str) -> Column:
    return F.exists("_toks", lambda t: _plain(t) & t.rlike(pattern))


def _rewrite(t: Column) -> Column:
    out = t
    for _, _, pattern, repl in REWRITE_RULES:
        out = _apply_rule(out, pattern, repl)
    return out


def convert(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the script rewritten by the ordered rules and the rules that fired, in order.

    Line structure is kept, so findings on the original text keep their line
    numbers.  Tokens are projected once, so the rules read them without
    recomputing the split.
    """
    staged = df.withColumn("_toks", tokens(F.col(text_col)))
    fired = F.filter(F.array(*[
        F.when(_in_plain_text(pattern), F.lit(f"{fam}.{rule}"))
        for fam, rule, pattern, _ in REWRITE_RULES]), lambda r: r.isNotNull())
    new = F.array_join(F.transform("_toks", lambda t: F.when(_plain(t), _rewrite(t)).otherwise(t)), "")
    return staged.withColumn("converted_text", new).withColumn("rules_fired", fired).drop("_toks")
