"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from html import escape

import numpy as np
import pytest
from pyspark.sql import functions as F

from copyproof.llm.decontaminate import benchmark_passages, folded_words
from copyproof.llm.line_templates import without_recurring_lines
from copyproof.llm.mixing import balanced_mix, target_sizes
from copyproof.llm.near_duplicates import bands_needed, missed, near_duplicates
from copyproof.llm.pages import extract_main_text, main_text
from copyproof.llm.quality import fit_quality, quality_score
from copyproof.llm.repeats import without_repeats
from copyproof.llm.vector_search import top_inner_products

DOCS = "doc_id long, text string, source string, item string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared passages and copies, a missing, an empty and a long text, and a repeated row."""
    rng = random.Random(5)
    shared = words(rng, 45)
    out = []
    for i in range(40):
        own = words(rng, rng.randint(1, 120))
        if i % 3 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = shared[rng.randint(0, 10):]
        out.append((i, " ".join(own), f"s{i % 4}", "x"))
    for i in range(40, 60):
        copy = out[i - 40][1].split()
        copy[rng.randrange(len(copy))] = "changed"
        out.append((i, "  ".join(copy), None, None))
    out += [(60, None, None, None), (61, "", "s1", None), (62, " ".join(words(rng, 30_000)), "s2", "x"), (63, "a b", "s2", "x")]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[0][1]), (2, "A, b!"), (3, None), (4, ""), (None, rows[7][1]), (5, " ".join(rows[0][1].split()[:12]))]
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 300):
        got = {r["doc_id"]: r for r in benchmark_passages(docs, tests, block_bytes=block).collect()}
        for doc, text, *_ in rows:
            own, hit, names = folded_words((text or "").encode()), set(), set()
            for name, item in items:
                test = folded_words((item or "").encode())
                n = min(10, len(test))
                windows = {tuple(test[i:i + n]) for i in range(len(test) - n + 1)} if test else set()
                at = [i for i in range(len(own) - n + 1) if n and tuple(own[i:i + n]) in windows]
                hit |= {i + k for i in at for k in range(n)}
                names |= {str(name)} if at and name else set()
            assert (got[doc]["n_words"], set(got[doc]["hit_words"]), set(got[doc]["items"])) == (len(own), hit, names)
    assert benchmark_passages(docs, tests.limit(0)).where(F.size("hit_words") > 0).isEmpty()


def test_repeats(spark, docs, rows):
    seen, expected = {}, {}
    for doc, text, *_ in sorted(set(rows[:-1]), key=lambda r: r[0]):
        own, gone = (text or "").split(), set()
        for i in range(len(own) - 19):
            if seen.setdefault(tuple(own[i:i + 20]), (doc, i)) != (doc, i):
                gone |= set(range(i, i + 20))
        expected[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = without_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_words"], r["n_removed"], r["text"]) == expected[r["doc_id"]]
    assert without_repeats(docs.limit(0)).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    same = spark.createDataFrame([(1, "a b"), (1, f"{text} {text}"), (2, text), (2, text), (3, f"x {text}"), (None, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in without_repeats(same).collect()) == [
        (0, 40, 0), (1, 2, 0), (1, 80, 0), (2, 40, 0), (2, 40, 0), (3, 41, 40)]


def test_near_duplicates(spark, docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    for r in near_duplicates(docs, width=3, percent=80).collect():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (
            len(sets[r["doc_id"]]), root[r["doc_id"]], root[r["doc_id"]] == r["doc_id"])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_bands_follow_the_threshold():
    assert (bands_needed(85, 2), bands_needed(80, 2)) == (10, 13)
    assert all(missed(p, bands_needed(p, 2), 2) < 1 / 13_000 for p in range(50, 101))


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares of 1.5 times all words, those above twice their source given to the others again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        out = {s: 2 * sizes[s] if s in full else weight[s] * left / sum(weight[t] for t in order if t not in full) for s in order}
        over = {s for s in order if s not in full and out[s] > 2 * sizes[s]}
        if not over:
            return out
        full |= over


def test_target_sizes(spark, tmp_path):
    rng = random.Random(11)
    for n, sizes in enumerate([{"a": 100, "b": 100, None: 10}, {f"s{i}": rng.randint(0, 10 ** rng.randint(0, 5)) for i in range(500)} | {None: 7}, {"a": 0}]):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in target_sizes(table, f"{tmp_path}/{n}").collect()}
        assert got == pytest.approx(targets(sizes))


def test_mix(docs, rows):
    mix = balanced_mix(docs, block_rows=7)
    got = mix.collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 2 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, balanced_mix(docs, block_rows=7).collect()))
    for source in ("s0", "s1", "s3"):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 0.05 * own[0]["target"]
    assert balanced_mix(docs.limit(0)).count() == 0


def test_quality_learns_from_other_documents(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(w + "###" * (i % 2) for w in words(rng, 50)), i % 2) for i in range(300)] + [(300, None, 0), (301, "", 1)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = fit_quality(table, table.where("doc_id < 200"))
    scored = table.where("doc_id >= 200").withColumn("score", quality_score(model)).collect()
    assert all((r["score"] > 0.5) == (r["quality"] == 1) for r in scored if r["text"])
    assert all(0 <= r["score"] <= 1 for r in scored)
    alone = fit_quality(table, table.limit(0))
    assert {r[0] for r in table.select(quality_score(alone)).collect()} == {0.5}


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home page, start here.</a></nav><article><h1>Head &amp; more</h1>"
            "<p>One  <b>long</b>\n sentence, with &eacute;.<p>Short<script>var x='</p>'</script><aside>Aside.</aside>"
            "<div class='comments'>Reader says: no.</div></article><footer>Foot, of the page.</footer>")
    assert main_text(page) == "Head & more\nOne long sentence, with é.\nShort"
    assert main_text(f"<body><ul><li>a</ul><div class=text><p>{escape('A < b, and so on. ' * 9)}</p><p>End</p></div>") == \
        f"{('A < b, and so on. ' * 9).strip()}\nEnd"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_recurring_lines(spark):
    rng = random.Random(4)
    texts = ["\n".join([" ".join(words(rng, 8)), f"Printed on day {i} by the office", " ".join(words(rng, 8))]) for i in range(20)]
    copied = ["\n".join(" ".join(words(random.Random(k), 8)) for k in range(3))] * 10
    table = spark.createDataFrame(list(enumerate([*texts, *copied, None, ""])), "doc_id long, text string")
    got = [r["text"] for r in without_recurring_lines(table).orderBy("doc_id").collect()]
    assert got == [*("\n".join(t.split("\n")[::2]) for t in texts), *copied, None, ""]


def test_main_text_is_chosen_by_ratios():
    body = "\n".join(f"Part {i} of the report, which is long, goes on; and on, until it ends. " * 4 + "End." for i in range(5))
    text = "".join(f"<p>{x}</p>" for x in body.split("\n"))
    teasers = "<article><h3>Other story</h3><p>A few words on it.</p></article>" * 3
    for around in ("body", "main"):
        assert main_text(f"<{around}><div class=story><h1>Report</h1>{text}</div>{teasers}</{around}>").endswith(body)
        assert "Other" not in main_text(f"<{around}><div class=story><h1>Report</h1>{text}</div>{teasers}</{around}>")
    replies = f"<section class=comments><article>{text}</article></section><article class=comment>{text}</article>"
    assert main_text(f"<article><h1>News</h1><p>Short, but it is the text.</p>{replies}</article>{replies}") == \
        "News\nShort, but it is the text."
    assert main_text(f"<div class=with-sidebar><article><h1>Report</h1>{text}</article></div>") == f"Report\n{body}"


def test_main_text_of_odd_pages(spark):
    text = "".join(f"<p id=p{i} class='c{i}'>Part {i} of the report, which is long, goes on; and on.</p>" for i in range(9))
    page = f"<nav><a>Home</a></nav><div>{text}</div><div class=sidebar><p>Other, and so on; and on. It is long, too.</p></div>"
    plain = re.sub(" id=p[0-9]+ class='c[0-9]+'", "", page)
    assert main_text(page) == main_text(plain) != "" and "Other" not in main_text(page)
    deep = "<div>Text, and more. " * 100_000 + "</span></p>" * 100_000
    assert main_text(deep).count("Text") > 0
    rows = [(1, page, "own"), (1, page, "own"), (2, None, None), (3, "", "x"), (None, "<p>Only this, a text.", "x")]
    table = spark.createDataFrame(rows, "page_id int, html string, text string")
    got = [tuple(r) for r in extract_main_text(table).collect()]
    assert got == [(1, main_text(page))] * 2 + [(2, ""), (3, ""), (None, "Only this, a text.")]
    assert extract_main_text(table.limit(0)).columns == ["page_id", "text"]


def kept_lines(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"].split("\n") for r in without_recurring_lines(table).orderBy("doc_id").collect()]


def test_recurring_lines_count_copies_once(spark):
    rng = random.Random(6)
    block = ["Read more on our pages", "All of the prices include tax", "Sent by the editors of it"]
    body = [[" ".join(words(rng, 12)) for _ in range(4)] for _ in range(8)]
    copy = [" ".join(words(rng, 12)) for _ in range(5)]
    copies = [[*copy[:2], *block, *copy[2:4], f"{copy[4]} {'x' * i}"] for i in range(1, 21)]
    got = kept_lines(spark, ["\n".join(t) for t in [*([*b[:2], "", *block, "", *b[2:]] for b in body), *copies]])
    assert got == [*([*b[:2], "", "", *b[2:]] for b in body), *([*c[:2], *c[5:]] for c in copies)]


def test_recurring_lines_of_one_leaf_have_their_own_templates(spark):
    rng = random.Random(7)
    footers = [f"This is the {a} {b} {c} {d}" for a, b, c, d in (words(rng, 4) for _ in range(6))]
    other = [f"This is the {' '.join(f'{w}{chr(97 + i % 26)}{chr(97 + i // 26)}' for w in words(rng, 4))}" for i in range(300)]
    texts = [[" ".join(words(rng, 12)), footers[i % 6] if i < 36 else other[i - 36], " ".join(words(rng, 12))] for i in range(336)]
    assert kept_lines(spark, ["\n".join(t) for t in texts]) == [t[::2] if i < 36 else t for i, t in enumerate(texts)]


def test_short_recurring_lines(spark):
    rng = random.Random(8)
    texts = [[" ".join(words(rng, 12)), "Read more.", f"Only {'x' * (i + 1)}", " ".join(words(rng, 12))] for i in range(9)]
    assert kept_lines(spark, ["\n".join(t) for t in texts]) == [[t[0], *t[2:]] for t in texts]


def test_sentences_that_open_alike_stay(spark):
    rng = random.Random(9)
    ends = ["know.", "care.", "sleep.", "eat meat.", "agree.", "mind.", "wait."]
    places = ["Rome", "Greece", "Egypt", "China", "Persia", "Troy", "India"]
    texts = [[" ".join(words(rng, 12)), f"I do not {a}", f"The history of ancient {b}", f"The history of ancient {b} in brief",
              f"Printed on day {i}", f"Page {i} of {i + 7}", " ".join(words(rng, 12))] for i, (a, b) in enumerate(zip(ends, places))]
    assert kept_lines(spark, ["\n".join(t) for t in texts]) == [[*t[:4], t[6]] for t in texts]


def boilerplate(texts: list[list[str]]) -> set[str]:
    """The lines whose template, made of their most frequent words, or whose whole text is in five documents or more."""
    held: dict[tuple, set[int]] = {}
    leaf_of, template_of = {}, {}
    for doc, lines in enumerate(texts):
        for line in lines:
            tokens = tuple("<*>" if re.search("[0-9]", t) else t for t in line.split(" "))
            leaf_of[line] = (len(tokens), tokens[:3]), tokens
            for at, token in enumerate(tokens[3:], 3):
                held.setdefault((leaf_of[line][0], at, token), set()).add(doc)
            held.setdefault(("text", line), set()).add(doc)
    for line, (leaf, tokens) in leaf_of.items():
        plain = [t for t in tokens if t != "<*>"]
        wanted = -int(-0.9 * len(plain) // 1) - sum(t != "<*>" for t in tokens[:3])
        ranked = sorted((-len(held[leaf, at, t]), at) for at, t in enumerate(tokens) if at > 2 and t != "<*>" and len(held[leaf, at, t]) > 4)
        if len(tokens) > 3 and 2 * len(plain) >= len(tokens) and len(ranked) >= wanted:
            constant = {0, 1, 2, *(at for _, at in ranked[:max(wanted, 0)])}
            template_of[line] = tuple(t if at in constant else "<*>" for at, t in enumerate(tokens))
            for doc in held["text", line]:
                held.setdefault(("template", template_of[line]), set()).add(doc)
    return {x for x in leaf_of if len(held["text", x]) > 4 or len(held.get(("template", template_of.get(x)), ())) > 4}


def test_recurring_lines_against_every_template(spark):
    rng = random.Random(10)
    texts = [[" ".join(words(rng, 150)), *(" ".join(rng.choices(["a", "b", "c7"], [9, 1, 1], k=rng.randint(1, 12))) for _ in range(12)),
              " ".join(words(rng, 150))] for _ in range(60)]
    gone = boilerplate(texts)
    assert 20 < len(gone) and any(x not in gone for t in texts for x in t[1:-1])
    assert any(x in gone for x in (y for t in texts for y in t) if sum(x in t for t in texts) < 5)
    assert kept_lines(spark, ["\n".join(t) for t in texts]) == [[x for x in t if x not in gone] for t in texts]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, (rng.normal(size=12) + 3 * (i % 3)).tolist()) for i in range(300)]
    odd = [(300, None), (301, [None] * 12), (302, [float("nan")] * 12), (303, [1.0]), (304, vectors[5][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(3)
    whole = {i: np.floor(np.array(v) * 1024) for i, v in [*vectors, odd[-1]]}
    got = top_inner_products(table, table.where("vec_id % 20 = 0"), k=5, block_rows=6).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == expected
