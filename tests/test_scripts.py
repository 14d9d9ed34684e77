"""Script-corpus jobs against straightforward Python versions of the same rules."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from copyproof.operators import scripts as sc
from copyproof.operators.script_calls import converted_calls, rewrite_calls
from copyproof.operators.script_tables import leading_words, script_objects, statement_words


def clean_reference(text: str) -> str:
    """Left-to-right scan: drop comments, then collapse blanks outside literals, then trim."""
    if text.startswith("﻿"):
        text = text[1:]

    def scan(t: str, drop_comments: bool):
        i, n = 0, len(t)
        while i < n:
            ch = t[i]
            if ch == "'":
                j = i + 1
                while j < n:
                    if t[j] == "'":
                        if j + 1 < n and t[j + 1] == "'":
                            j += 2
                            continue
                        j += 1
                        break
                    j += 1
                yield "lit", t[i:j]
                i = j
            elif ch == '"':
                j = t.find('"', i + 1)
                j = n if j < 0 else j + 1
                yield "lit", t[i:j]
                i = j
            elif drop_comments and t.startswith("--", i):
                j = t.find("\n", i)
                i = n if j < 0 else j
            elif drop_comments and t.startswith("/*", i):
                j = t.find("*/", i + 2)
                i = n if j < 0 else j + 2
            else:
                yield "other", ch
                i += 1

    no_comments = "".join(s for _, s in scan(text, True))
    joined = []
    buf = []
    for kind, s in scan(no_comments, False):
        if kind == "lit":
            joined.append(re.sub(r"[ \t\r\n]+", " ", "".join(buf)))
            buf = []
            joined.append(s)
        else:
            buf.append(s)
    joined.append(re.sub(r"[ \t\r\n]+", " ", "".join(buf)))
    return "".join(joined).strip(" ")


CODE_RE = re.compile(r"SQLCODE[ \t\r\n]*=[ \t\r\n]*(-?[0-9]+)(?![A-Za-z0-9])", re.IGNORECASE)


def codes_reference(script_id: int, text: str) -> list[tuple]:
    out = []
    for k, m in enumerate(CODE_RE.finditer(text), start=1):
        code = m.group(1)
        out.append((script_id, k, code, sc.ERROR_CODE_STATES.get(int(code), sc.UNKNOWN_STATE)))
    return out


def findings_reference(script_id: int, text: str) -> set[tuple]:
    out = set()
    for no, line in enumerate(text.split("\n"), start=1):
        line = line[:-1] if line.endswith("\r") else line
        for name, sev, pattern, _ in sc.REVIEW_CHECKS:
            if re.search(pattern.replace("(?i)", ""), line, re.IGNORECASE | re.ASCII):
                out.add((script_id, no, name, sev))
    return out


def _scripts(spark, folder):
    return spark.read.parquet(f"{folder}/scripts.parquet")


def test_clean_edge_cases(spark):
    # Made-up script fragments for the test.
    texts = ["﻿SELECT  'a -- b' , \"x/*y\" -- gone\n\tFROM t /* gone 'q' */ WHERE c = 'it''s'\r\n",
             "a/* x */b", "x -- tail", "'unterminated  literal", "/* open comment", "", "  \n\t "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r["id"]: r["c"] for r in df.select("id", sc.clean_text(F.col("text")).alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == clean_reference(t)
    assert got[0] == "SELECT 'a -- b' , \"x/*y\" FROM t WHERE c = 'it''s'"
    again = df.select(sc.clean_text(sc.clean_text(F.col("text"))).alias("c")).collect()
    assert [r["c"] for r in again][0] == got[0]


def test_convert_keeps_literals_and_lines(spark):
    # Made-up procedure text for the test.
    text = ("REPLACE PROCEDURE p.x ()\nSQL SECURITY INVOKER\nBEGIN\n"
            "  SEL NVL(a, 0) FROM t WHERE s = 'SEL NVL( -- keep';\n"
            "  IF SQLCODE = -803 THEN SET v = 1; END IF;\n"
            "  IF SQLCODE = 42 THEN SET v = 2; END IF;\n"
            "  -- SEL in a comment stays\nEND PROCEDURE;\n")
    df = spark.createDataFrame([(1, text)], "id int, text string")
    r = sc.convert(df).first()
    out = r["converted_text"]
    assert out.count("\n") == text.count("\n")
    assert "CREATE OR REPLACE PROCEDURE p.x ()" in out
    assert "SELECT COALESCE(a, 0) FROM t WHERE s = 'SEL NVL( -- keep';" in out
    assert "SQLSTATE = '23505'" in out and "SQLSTATE = '58004'" in out
    assert "-- SEL in a comment stays" in out
    assert "SQL SECURITY" not in out and out.rstrip().endswith("END;")
    assert "header.replace_procedure" in r["rules_fired"] and "shorthand.sel" in r["rules_fired"]


def test_very_long_texts_without_quotes_and_one_long_literal(spark):
    """Texts made up for the test: token patterns must not recurse per character."""
    from copyproof.operators.scripts import TOKEN

    texts = spark.createDataFrame([("x" * 300_000,), ("'" + "y" * 300_000 + "'",)], "text string")
    tokens = texts.selectExpr(f"size(regexp_extract_all(text, r\"{TOKEN.replace(chr(34), chr(92) + 'x22')}\", 0)) AS n")
    assert [r["n"] for r in tokens.collect()] == [1, 1]


# Made-up script lines and what the target dialect writes for them.
CALLS = [
    ("COALESCE(NULLIFZERO(v), ZeroIfNull( w ))", "COALESCE(CASE WHEN v = 0 THEN NULL ELSE v END, COALESCE(w, 0))", 2),
    ("INDEX(a, NVL(b,1)) x PRIMARY INDEX (a, b)", "LOCATE(COALESCE(b, 1), a) x PRIMARY INDEX (a, b)", 2),
    ("POSITION(f(a IN b) IN c)", "LOCATE(f(a IN b), c)", 1),
    ("OREPLACE(x, ' ', null) || OREPLACE(x, y)", "REPLACE(x, ' ', '') || OREPLACE(x, y)", 1),
    ("TO_DATE(a, 'YYYY-MM-DD') TO_DATE(a, 'DD') TO_CHAR(b,'Q')", "DATE(a) TO_DATE(a, 'DD') VARCHAR_FORMAT(b, 'Q')", 2),
    ("CURRENT_DATE + interval '12' day - SYSDATE", "CURRENT DATE + 12 DAYS - CURRENT TIMESTAMP", 3),
    ("NVL(a, NVL(b, c); NVL(1,2))", "NVL(a, COALESCE(b, c); COALESCE(1, 2))", 2),
    ("'NVL(a,b)' \"NVL\"(a,b) -- NVL(a,b)\n/* NVL(a,b)", "'NVL(a,b)' \"NVL\"(a,b) -- NVL(a,b)\n/* NVL(a,b)", 0),
    ("NVL(a -- first\n, b)", "COALESCE(a -- first\n, b)", 1),
    ("", "", 0),
]


def test_function_calls_are_rewritten_once(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CALLS)] + [(99, None)], "id int, text string")
    once = df.select("id", converted_calls(F.col("text")).alias("c")).select("id", "c.*").orderBy("id")
    assert [(r["text"], r["n_rewritten"]) for r in once.collect()] == [c[1:] for c in CALLS] + [(None, 0)]
    twice = once.select("id", converted_calls(F.col("text")).alias("c")).select("id", "c.*").orderBy("id")
    assert [(r["text"], r["n_rewritten"]) for r in twice.collect()] == [(c[1], 0) for c in CALLS] + [(None, 0)]


def test_long_and_deep_calls():
    deep = "NVL(" * 5000 + "x" + ",1)" * 5000
    assert rewrite_calls(deep) == ("COALESCE(" * 5000 + "x" + ", 1)" * 5000, 5000)
    assert rewrite_calls("NVL(" * 100_000)[1] == 0
    amount = "CASE WHEN k IN ('A', 'B') THEN amt END"
    assert rewrite_calls(f"ZEROIFNULL({amount})") == (f"COALESCE({amount}, 0)", 1)
    assert rewrite_calls(f"POSITION({amount} IN t)") == (f"LOCATE({amount}, t)", 1)


def test_tables_and_procedures_of_a_script(spark):
    # Made-up statements for the test.
    cases = {
        "select trim(BOTH FROM a.b), EXTRACT(YEAR FROM t.c) FROM s.t x, (SELECT q FROM s.u) y, s.v WHERE a.b = 1":
            {("S.T", "read"), ("S.U", "read"), ("S.V", "read")},
        "UPDATE t FROM s.a t, s.b u SET x = u.x; DELETE FROM s.c WHERE x IN (SEL 1 FROM s.d)":
            {("S.A", "read"), ("S.A", "write"), ("S.B", "read"), ("S.C", "write"), ("S.D", "read")},
        "MERGE INTO a.b t USING c.d s ON t.i = s.i WHEN MATCHED THEN UPDATE SET x = s.x":
            {("A.B", "write"), ("C.D", "read")},
        "REPLACE PROCEDURE p.q (a INT) BEGIN CALL s.log(a.b, 'FROM x.y'); COLLECT STATISTICS ON s.z; -- FROM x.y\n END":
            {("S.LOG", "call")},
        "CREATE MULTISET VOLATILE TABLE x.y AS (SELECT 1 FROM\r\n z.z JOIN z . y ON 1 = 1); DROP TABLE x.z":
            {("X.Y", "write"), ("Z.Z", "read"), ("Z.Y", "read")},
        "INSERT INTO s.h (a, b) SELECT a.c, b.d FROM local_table, s.h": {("S.H", "write"), ("S.H", "read")},
        "SELECT 1 FROM (s.a JOIN s.b ON s.a.x = 1), ((s.c)), \"s;x\".\"from y\"":
            {("S.A", "read"), ("S.B", "read"), ("S.C", "read"), ("S;X.FROM Y", "read")},
        "a ) b) SELECT 1 FROM x.y; ; 'FROM x.z": {("X.Y", "read")}}
    df = spark.createDataFrame([*enumerate(cases), (98, ""), (99, None)], "script_id int, text string")
    got = script_objects(df).groupBy("script_id").agg(F.collect_list(F.struct("object_name", "usage")).alias("used")).collect()
    assert {r["script_id"]: sorted(map(tuple, r["used"])) for r in got} == {i: sorted(c) for i, c in enumerate(cases.values())}


def test_headers_and_random_numbers_keep_their_meaning(spark):
    df = spark.createDataFrame([("CREATE OR REPLACE PROCEDURE a.b()\n-- x\nBT;\nSET v = RANDOM(1, 10);",)], "text string")
    once = sc.convert(df).first()
    assert once["converted_text"].startswith("CREATE OR REPLACE PROCEDURE a.b()\n")
    assert "(1 + FLOOR(RAND() * (10 - (1) + 1)))" in once["converted_text"]
    assert "blocks.transaction_begin" in once["rules_fired"]


def test_only_names_and_words_around_them_are_followed_through_brackets(spark):
    scripts = spark.createDataFrame([(1, "SELECT a FROM s.t")], "script_id int, text string")
    lines = script_objects(scripts)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    by_bracket = max(i for i in windows if "depth" in lines[i])
    assert any("Filter" in line for line in lines[by_bracket:max(windows)])


def test_words_between_a_leading_word_and_a_name_break_the_link(spark):
    cases = {
        "SELECT a FROM x s.t": set(), "SELECT a FROM ((s.t)) b": {("S.T", "read")}, "CALL x s.p": set(), "CALL s.p(a, s.b)": {("S.P", "call")},
        "UPDATE b SET x = 1 FROM s.t b": {("S.T", "read"), ("S.T", "write")}, "INSERT INTO x s.t": set(),
        "CREATE MULTISET VOLATILE TABLE s.t (a INT)": {("S.T", "write")}}
    df = spark.createDataFrame(list(enumerate(cases)), "script_id int, text string")
    got = {tuple(r) for r in script_objects(df).collect()}
    assert got == {(i, *used) for i, found in enumerate(cases.values()) for used in found}


def test_columns_and_function_calls_do_not_become_rows(spark):
    # Made-up statement: 500 columns and calls, two tables.
    columns = ", ".join(f"COALESCE(a.c{i}, b{i}, 0) AS d{i}" for i in range(500))
    scripts = spark.createDataFrame([(1, f"SELECT {columns} FROM s.t a, (SELECT x FROM s.u) b; SELECT {columns}")], "script_id int, text string")
    rows = leading_words(statement_words(scripts)).orderBy("pos").collect()
    assert [(r["word"], r["name"]) for r in rows if r["word"] not in ("(", ")")] == [("SELECT", None), ("FROM", "S.T"), ("SELECT", None), ("FROM", "S.U")]
    assert len(rows) == 6
    assert {tuple(r) for r in script_objects(scripts).collect()} == {(1, "S.T", "read"), (1, "S.U", "read")}


def test_brackets_that_are_never_closed_or_opened(spark):
    # Made-up statements for the test.
    cases = {") SELECT 1 FROM s.t, s.u": {"S.T", "S.U"}, "SELECT 1 FROM (s.t, (s.u": {"S.T", "S.U"}, "SELECT f(1 FROM s.t": set(), "FROM s.t (": {"S.T"}}
    df = spark.createDataFrame(list(enumerate(cases)), "script_id int, text string")
    got = {(r["script_id"], r["object_name"]) for r in script_objects(df).collect()}
    assert got == {(i, name) for i, names in enumerate(cases.values()) for name in names}
