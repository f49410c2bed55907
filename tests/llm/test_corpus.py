"""Corpus operators against brute force on small rows that the tests make up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainline.llm import languages, line_dedup, main_text, mixing, near_dedup, pii, quality, sentencepieces, url_rules, vector_dedup
from chainline.llm.components import connected_components
from chainline.llm.likely import with_likely

DOCUMENTS = "doc_id long, text string, lang string, source string, size string, kept int"


def documents(spark, rows):
    """Rows of id, text, language and source, with two columns whose names clash with results."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], DOCUMENTS).repartition(3)


def made_up_text(rng, words, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words))


# --- personal data; all addresses and numbers below are made up ---

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                     "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if valid:
                found.append((m.start(), rank, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["1", "25", "4242 4242 4242 4242", "@", ".", "-", "+", "a", "b.c", " ", "(", "é", "1.2.3.4", "+49 30 1234567", "😀"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [s for s in pii.find_spans(text) if s[2] in pii.BASE_KINDS] == base_spans(text), text


def test_identifier_and_address_spans():
    text = 'token = "a1b2c3d4e5" and https://ann:pw@host.example/x but no token here'
    assert [(kind, text[start:end]) for start, end, kind in pii.find_spans(text) if kind in ("account", "address")] == [
        ("account", "a1b2c3d4e5"), ("address", "ann:pw@host.example")]


def test_account_values_reach_to_their_end():
    # keys and tokens are made up for this test
    values = ["a1b2" * 60, "Zm9v+YmFy/MTIz4DU2Nzg5MA==", "/9j4AAQ1234+x/7=", "eyJhbGci0.eyJzdWIi1234.c2ln-bmF0_dXJl"]
    for value in values:
        for text in (f'secret = "{value}", next', f"The token: {value}. More", f"api_key={value}&page=2"):
            assert [text[start:end] for start, end, kind in pii.find_spans(text) if kind == "account"] == [value]


def test_personal_data_of_null_and_empty_text(spark):
    df = documents(spark, [(1, None, None, None), (2, "", "en", "a")]).select(pii.personal_data(F.col("text")).alias("f"))
    empty = hashlib.sha256(b"").hexdigest()
    assert {(r.n_email, r.base_sha256, r.spans) for r in df.select("f.*").collect()} == {(0, empty, "")}


# --- source mix ---

def expected_targets(sizes, weights, share):
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        rest = [n for n in names if n not in full]
        level = left / sum(weight[n] for n in rest) if rest else 0
        over = [n for n in rest if level * weight[n] > 2 * sizes[n]]
        if not over:
            return full | {n: level * weight[n] for n in rest}
        for n in over:
            full[n] = 2 * sizes[n]
            left -= full[n]


def test_mix_meets_targets_and_repeats_no_document_too_often(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, rng.randint(0, 60)), "en", rng.choice(["a", "a", "a", "é", "z", None])) for i in range(300)]
    rows += [(1000, None, "en", "only-null"), (1001, made_up_text(rng, 9000), "en", "long"), rows[0], rows[0]]
    df = documents(spark, rows)
    mix = mixing.mix_sources(df, block_words=32).collect()
    assert len(mix) == len(rows)
    sizes, taken = {}, {}
    for row in mix:
        assert 0 <= row.taken <= 2 * row["size"]
        sizes[row.source] = sizes.get(row.source, 0) + row["size"]
        taken[row.source] = taken.get(row.source, 0) + row.taken
    for source, target in expected_targets(sizes, (3, 1, 2), 1.5).items():
        assert abs(taken[source] - target) <= 3, source
    again = mixing.mix_sources(df, block_words=32).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_slots_without_a_source_are_spread_over_the_mix(spark):
    targets = spark.createDataFrame([("a", 1000, 1500.0), (None, 1000, 1500.0)], "source string, source_size long, target double")
    slots = sorted(r.slot for r in mixing.schedule(targets, 3000.0, 10).where("source IS NULL").collect())
    assert len(slots) == 150
    assert all(abs(slot - 2 * n) <= 6 for n, slot in enumerate(slots))


# --- languages ---

def test_languages_of_held_out_and_switching_text(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcdeimno", "bb": "stuvwxyzo"}
    text = lambda lang, n: made_up_text(rng, n, alphabets[lang])
    names = [rng.choice(list(alphabets)) for _ in range(200)]
    field = languages.fit_field([text(n, 40) for n in names], names)
    rows = [(i, text(n, 30), n, "s") for i, n in enumerate(names)]
    odd = [(900, None, None, None), (901, "12 !?", "aa", "s"), (902, text("aa", 90) + " " + text("bb", 30), None, None)]
    got = {r.doc_id: r for r in documents(spark, rows + odd).select("doc_id", languages.language(F.col("text"), field).alias("l"))
           .select("doc_id", "l.*").collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows]) > 0.97
    assert (got[900].lang_pred, got[901].lang_pred, got[900].score) == ("und", "und", 0)
    assert got[902].lang_pred == "aa" and 0.65 < got[902].score < 0.85


def test_forward_backward_equals_enumeration():
    from itertools import product
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    found, _ = languages.forward_backward(scores, moves, np.zeros(4, int), np.arange(4))
    exact = np.zeros((4, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for i, s in enumerate(path):
            exact[i, s] += weight
    assert np.allclose(found, exact / exact.sum(axis=1, keepdims=True))


# --- vectors and components ---

def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 160)} | {200: 199}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    near = base[:40].repeat(3, axis=0) + rng.normal(size=(120, 16)) * 0.12
    vectors = np.concatenate([base, near, base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_dedup.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    for _ in label:
        label = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
    assert [got[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(vectors))] == label.tolist()
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))


# --- SentencePiece ---

@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_chunks_encode_and_decode_as_the_library_does():
    table = sentencepieces.ChunkTable(sentencepieces.read_model())
    rng = random.Random(6)
    parts = [" ", "  ", "▁", "a", "the", "\n", "\t", "é", "😀", "\x00", "x y", "<s>", "　", "123", "word" * 50]
    texts = ["", " "] + ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    for text, ids in zip(texts, table.encode(texts), strict=True):
        assert ids.tolist() == table.model.encode(text, add_bos=True, add_eos=True), repr(text)
        assert table.decode(ids) == text.replace("▁", " ")


# --- URLs ---

def test_url_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"), "x://b.org/fr/a": ("b.org", "/fr/a", "org/fr/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"),
        "http://example.com/x.net/": ("example.com", "/x.net/", None, "allow"), "http://my-casino.com/": ("my-casino.com", "/", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    host, path = url_rules.url_parts(F.col("url"))
    df = spark.createDataFrame([(url,) for url in cases], "url string").select("url", host.alias("h"), path.alias("p"))
    got = df.withColumn("j", url_rules.judge(F.concat("h", "p"))).select("url", "h", "p", "j.rule", "j.verdict").collect()
    assert {r.url: tuple(r)[1:] for r in got} == cases


def test_automaton_equals_patterns():
    rng = random.Random(7)
    for _ in range(150):
        globs = [re.sub(r"\*{3,}", "**", "".join(rng.choices(["a", "b", "/", "?", "*", "**", "c" * 40], k=rng.randint(0, 7)))) for _ in range(6)]
        texts = ["".join(rng.choices("ab/c", k=rng.randint(0, 10))) for _ in range(20)] + ["c" * 80]
        found = url_rules.GlobAutomaton(globs).matches(texts)
        for j, glob in enumerate(globs):
            pattern = re.sub(r"\*\*|\*|\?|.", lambda m: {"**": ".*", "*": "[^/]*", "?": "."}.get(m[0], re.escape(m[0])), glob)
            assert found[:, j].tolist() == [re.fullmatch(pattern, text) is not None for text in texts]


# --- quality ---

def test_text_statistics_equal_plain_counts_and_junk_goes(spark):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, rng.randint(60, 200)), "en", "a") for i in range(150)]
    rows += [(500, " ".join(w + "%%%" for w in made_up_text(rng, 90).split()), "en", "a"), (501, None, None, None), (502, "", "en", "a"),
             (503, "a b c a b c\n \na b c a b c\n" * 9, "en", "a"), (504, "one\n\none\r\none", "xx", "b"), rows[0]]
    got = quality.judge_quality(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = {row[0]: row[1] or "" for row in rows}
    for r in got:
        text = texts[r.doc_id]
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert r.kept == (r.doc_id < 500), r


# --- pages ---

def test_main_text_keeps_articles_and_unique_runs(spark):
    shared = "<div>Read our terms of use before you leave this site</div>"
    page = lambda body: f"<html><head><title>T</title></head><body><nav>Menu</nav>{shared}{body}<footer>End</footer></body>"
    rows = [(1, "http://h/1", page("<article><h1>Title</h1><p>One &amp; <b>t</b>wo<br>three</p><aside>no</aside></article>")),
            (2, "http://h/2", page("<div>All of this is only here</div><form>Name</form><div class='comments'>I agree</div>")),
            (3, "http://h/3", page("<article>cut <b>off</b> here").split("ter>")[0]), (4, None, None), (5, "http://h/5", "")]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "Title One & two three", 2: "All of this is only here", 3: "cut off here", 4: "", 5: ""}
    assert all(r.n_chars == len(r.text) for r in got)


def test_notices_go_and_repeated_articles_stay(spark):
    rng = random.Random(13)
    notice = "Get our weekly letter with the best stories of the town today"
    own = [made_up_text(rng, 30) for _ in range(4)]
    story = made_up_text(rng, 80)
    rows = [(i, f"http://h/{i}", f"<article><p>{text[:90]}</p><p>{notice}</p><p>{text[90:]}</p></article>") for i, text in enumerate(own)]
    rows += [(10 + i, f"http://h/copy{i}", f"<div>{story}</div>") for i in range(4)]
    rows += [(20 + i, f"http://g/version{i}", f"<div>{story} version{i}</div>") for i in range(3)]
    rows += [(30, "http://f/1", "<div class='content-sidebar-wrap'><article class='post has-comments'>Kept</article></div><div class='sidebar'>Gone</div>")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].replace(" ", "") for i in range(4)] == [text.replace(" ", "") for text in own]
    assert all(got[10 + i] == story for i in range(4))
    assert all(got[20 + i] == f"{story} version{i}" for i in range(3))
    assert got[30] == "Kept"


@pytest.mark.parametrize("body, text", [
    ("<article><p class='share'>Share this<p>Rest of the story</article>", "Rest of the story"),
    ("<article><p class='share'><b>Share this<p>Rest</article>", "Rest"),
    ("<article><ul><li class='related'>More<li>One<li>Two</ul>Three</article>", "One Two Three"),
    ("<article><ul><li class='related'><ul><li>More</ul>here</ul>Three</article>", "Three"),
    ("<article><table><tr><td class=menu>Menu<td>Cell<tr><td>Next</table></article>", "Cell Next"),
    ("<div><footer>Imprint</div><p>Text", "Text"), ("<div class='ad'></b>Buy</div>Text", "Text"),
    ("<p>One<div class='ad'>Buy</p></div>Two", "One Two")])
def test_left_out_elements_end_where_html_ends_them(body, text):
    assert main_text.own_text(body, None) == text


def test_shared_runs_equal_a_search_of_all_pages(spark):
    """Blocks of made-up words, of which some stand on several pages, whole or within longer ones."""
    rng = random.Random(4)
    common = [made_up_text(rng, size) for size in (9, 10, 11, 25)]
    rare = made_up_text(rng, 12)
    pages = []
    for _ in range(60):
        blocks = [made_up_text(rng, rng.randint(1, 60)) for _ in range(4)]
        for text in rng.sample(common, 2):
            blocks.insert(rng.randint(0, 4), text if rng.random() < 0.7 else f"{made_up_text(rng, 2)} {text}")
        pages.append((rng.random() < 0.5, blocks + [rare] * (len(pages) < 5)))

    def runs(declared, block):
        words = block.split()
        if len(words) < 10:
            return [] if declared else [tuple(words)]
        return [tuple(words[i:i + 10]) for i in range(len(words) - 9)]

    counts = Counter(run for declared, blocks in pages for run in {run for block in blocks for run in runs(declared, block)})

    def expected(declared, blocks):
        kept = []
        for block in blocks:
            covered, found = [False] * len(block.split()), runs(declared, block)
            for i, run in enumerate(found):
                if counts[run] >= (6 if declared else 3):
                    covered[i:i + len(run)] = [True] * len(run)
            if not all(covered):
                kept.append(block)
        whole = " ".join(blocks)
        return " ".join(kept) if len(" ".join(kept).split()) >= len(whole.split()) / 4 else whole

    html = lambda declared, blocks: "".join(f"<p>{block}</p>" for block in blocks) if not declared else \
        "<article>" + "".join(f"<p>{block}</p>" for block in blocks) + "</article>"
    rows = [(i, f"http://h/{i}", html(*page)) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: expected(*page) for i, page in enumerate(pages)}
    assert any(got[i] != " ".join(blocks) for i, (_, blocks) in enumerate(pages))


# --- lines ---

def test_the_filter_before_a_join_loses_no_match(spark):
    members = spark.range(0, 3000, 3).withColumnRenamed("id", "key")
    rows = with_likely(spark.createDataFrame([(None,)], "key long").union(spark.range(3000)), "key", members, "likely").collect()
    assert len(rows) == 3001 and all(row.likely for row in rows if row.key is not None and row.key % 3 == 0)
    assert sum(row.likely for row in rows) < 1010


def test_repeated_lines_stay_once(spark):
    rng = random.Random(9)
    line = made_up_text(rng, 40)
    close = line.replace(line.split()[7], "changed", 1)
    other = made_up_text(rng, 40)
    rows = [(1, f"{line}\nshort\n\n{other}", "en", "a"), (2, f"short\n{close}\n{other} more", "en", "a"), (3, None, None, None),
            (4, "", "en", "a"), (5, line, "en", "a"), (5, line, "en", "a")]
    got = line_dedup.drop_repeated_lines(documents(spark, rows))
    assert got.columns == ["doc_id", "text", "lang", "source", "size", "kept", "lines_dropped"]
    assert sorted((r.doc_id, r.text or "", r.lines_dropped) for r in got.collect()) == [
        (1, rows[0][1], 0), (2, "", 3), (3, "", 0), (4, "", 0), (5, "", 1), (5, "", 1)]


def test_all_lines_of_a_bucket_are_compared(spark):
    rng = random.Random(11)
    lines = []
    for _ in range(6):
        template = made_up_text(rng, 45)
        for _ in range(12):
            copy = list(template)
            for at in rng.sample(range(len(copy)), rng.randint(1, 3)):
                copy[at] = "#"
            lines.append("".join(copy))
    df = line_dedup.document_lines(documents(spark, [(i, line, "en", "a") for i, line in enumerate(lines)]))
    signed = line_dedup.signed_lines(df).withColumn("bands", F.array(F.lit(1).cast("long")))
    names = {r.line: r.line_id for r in df.collect()}
    sets = {names[line]: {line[i:i + 10] for i in range(len(line) - 9)} for line in lines}
    similar = [(a, b) for a in sets for b in sets if a > b and len(sets[a] & sets[b]) >= 0.9 * len(sets[a] | sets[b])]
    assert 0 < len(similar) < 6 * 66
    components = lambda links: {(r.node, r.component) for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    found = [tuple(r) for r in line_dedup.similar_lines(df, signed, 0.9).collect()]
    assert set(found) <= set(similar) and components(found) == components(similar)


def test_lines_that_are_just_too_different_are_hardly_proposed(spark):
    rng = random.Random(13)
    template = made_up_text(rng, 60)
    lines = []
    for _ in range(60):  # each two copies share about half of their shingles
        copy = list(template)
        for at in rng.sample(range(len(copy)), len(copy) // 60):
            copy[at] = rng.choice("+#*")
        lines.append("".join(copy))
    sets = [{line[i:i + 10] for i in range(len(line) - 9)} for line in lines]
    parts = [len(a & b) / len(a | b) for i, a in enumerate(sets) for b in sets[:i]]
    similar = sum(part >= 0.9 for part in parts)
    assert sum(part >= 0.4 for part in parts) > 1000 and similar < 20
    df = line_dedup.document_lines(documents(spark, [(i, line, "en", "a") for i, line in enumerate(lines)]))
    signed = line_dedup.signed_lines(df).withColumn("bands", F.array(F.lit(1).cast("long")))
    apart = signed.select(F.lit(1).cast("long").alias("band"), "line_id", "bits", F.col("line_id").alias("part"))
    proposed = line_dedup.pairs_apart(apart, signed, df.select("line_id", "line"), 0.9)
    assert similar <= proposed.count() < 100


def test_signing_makes_no_row_for_each_shingle(spark):
    lines = spark.createDataFrame([(1, "a made-up line of some length"), (2, "short"), (1, "a made-up line of some length")], "line_id long, line string")
    signed = line_dedup.signed_lines(lines)
    assert "Generate" not in signed._jdf.queryExecution().toString()
    assert sorted((row.line_id, row.times) for row in signed.collect()) == [(1, 2), (2, 1)]


def test_bands_find_similar_lines(spark):
    rng = random.Random(12)
    lines = []
    for _ in range(60):
        template = made_up_text(rng, 40)
        for _ in range(5):
            copy = list(template)
            for at in rng.sample(range(len(copy)), rng.randint(0, 2)):
                copy[at] = rng.choice("+#")
            lines.append("".join(copy))
    lines = sorted(set(lines))
    df = line_dedup.document_lines(documents(spark, [(i, line, "en", "a") for i, line in enumerate(lines)]))
    buckets = {r.line: set(r.bands) for r in df.select("line_id", "line").join(line_dedup.signed_lines(df), "line_id").collect()}
    sets = {line: {line[i:i + 10] for i in range(len(line) - 9)} for line in lines}
    similar = [(a, b) for a in lines for b in lines if a > b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(similar) > 200
    assert sum(bool(buckets[a] & buckets[b]) for a, b in similar) >= 0.97 * len(similar)


def test_every_character_of_a_line_counts(spark):
    typo = "somewhere between mountains travellers discovered forgotten villages surrounded by beautiful meadows yesterday"
    rows = [(1, typo, "en", "a"), (2, typo.replace("forgotten", "forgottin"), "en", "a"),
            (3, "abcdefghijklmnopqrstuvwx", "en", "a"), (4, "0123456789klmnopqrstuvwx", "en", "a"), (5, "abcdefghij++mnopqrstuvwx", "en", "a")]
    got = line_dedup.drop_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id for r in got if r.lines_dropped} == {2}


# --- near duplicates ---

def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(10)
    rows = []
    for group in range(12):
        words = made_up_text(rng, 220).split()
        for _ in range(12):
            copy = list(words)
            for at in rng.sample(range(len(words)), rng.randint(0, 5)):
                copy[at] = "new%d" % rng.randint(0, 999)
            rows.append((len(rows), " ".join(copy), "en", "a"))
    rows += [(900, None, None, None), (901, "", "en", "a"), (902, " \n", "en", "a"), (903, "Two words", "en", "a"), (904, "two\nWORDS", "en", "a")]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, rows)).collect()}
    sets = {row[0]: shingles(row[1]) for row in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(30):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert {i: r.component_id for i, r in got.items()} == label
    assert all(r.n_shingles == len(sets[i]) and r.kept == (label[i] == i) for i, r in got.items())


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    words = made_up_text(random.Random(12), 300).split()
    close = [*words[:130], "new", *words[131:160], "new", *words[161:190], "new", *words[191:220], "new", *words[221:250], "new", *words[251:]]
    rows = [(1, " ".join(words), "en", "a"), (2, " ".join(close), "en", "a")]
    shared, union = (len(f(shingles(rows[0][1]), shingles(rows[1][1]))) for f in (set.intersection, set.union))
    assert 0.8 <= shared / union < 0.85
    assert corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "").count() == 1
    for percent in (80, 85, 90):
        bands, values = near_dedup.band_shape(percent)
        assert bands * values <= near_dedup.MINIMA and (1 - (percent / 100)**values)**bands < 0.002


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert near_dedup.near_duplicates(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert quality.judge_quality(empty).count() == 0
    assert vector_dedup.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
