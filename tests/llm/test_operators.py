"""The text and embedding operators against plain brute-force versions, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from ledgerstar.llm import (jaccard, licenses, lines, mixing, pieces, quality, repeats, toxicity,
                            urls, vectors)
from ledgerstar.session import stored

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, id int"


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.choice([3, 12, 40, 150])) for _ in range(40)]
    shared = prose(30)
    for text in list(texts[:15]):
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        texts += [text, " ".join(parts), f"{prose(10)}\n{shared}\n{prose(10)}"]
    texts += [None, None, "", " \n\t", "a", "A", "a a a a a a a a", "x" * 5000, "🙂 " * 60]
    rows = [(i, t, "en", rng.choice(["s1", "s2", None]), None, "n", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[0], None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def components(n: int, links) -> list[int]:
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("width, percent, block, pivots", [(3, 90, 250_000, 16), (5, 80, 100, 16), (5, 80, 100, 1)])
def test_jaccard_components(docs, rows, width, percent, block, pivots, monkeypatch):
    monkeypatch.setattr(jaccard, "PIVOTS", pivots)
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    sets = [shingles(r[1]) for r in rows]
    root = components(len(rows), (
        (a, b) for a, b in itertools.combinations(range(len(rows)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])))
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None)
             for r in set(root)}
    want = [(row[0], len(s), least[r]) for row, s, r in zip(rows, sets, root)]
    got = [tuple(r) for r in jaccard.jaccard_components(docs, width, percent, block).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_passages_do_not_chain_a_region(spark):
    """Texts made of a few shared passages and some words of their own: linked only to their copies."""
    rng = random.Random(9)
    prose = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    passages = [prose(50) for _ in range(12)]
    texts = []
    for i in range(150):
        own = prose(40)
        texts.append([*own[:20], *passages[rng.randrange(12)], *own[20:], *passages[rng.randrange(12)]])
        if i % 5 == 0:
            texts.append([*texts[-1][:-1], "changed"])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard.jaccard_components(table, 5, 80, 1500).collect()}
    want = {i: i - 1 if t[-1] == "changed" else i for i, t in enumerate(texts)}
    assert got == want
    sets = [jaccard.shingler(5)(t.encode()) for _, t in rows]
    wording = spark.createDataFrame([(1, jaccard.set_id(s), len(s), bytearray(s.tobytes())) for s in sets],
                                    "region bigint, set_id bigint, size bigint, shingles binary")
    regions = {r["set_id"]: r["region"] for r in jaccard.split_regions(wording, 80, 1500, 8).collect()}
    assert max(Counter(regions.values()).values()) <= 10  # all 180 were one region
    for i, first in want.items():
        if i != first:
            pair = [regions[jaccard.set_id(sets[k])] for k in (i, first)]
            assert pair[0] == pair[1]


def test_large_batches_are_signed_in_parts(monkeypatch):
    monkeypatch.setattr(jaccard, "PART", 100)
    texts = [b"one two three four %d" % i for i in range(20)] + [None, b"x " * 200]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["text"])
    nothing = jaccard.Common(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    signed = [{i for ids in part.column("ids").to_pylist() for i in np.frombuffer(ids, np.int64).tolist()}
              for part in jaccard.sign_sets(2, 0.8, 4, nothing)(iter([batch]))]
    assert max(map(len, signed)) <= 5
    assert set().union(*signed) == {jaccard.set_id(jaccard.shingler(2)(t)) for t in texts if t}


@pytest.mark.parametrize("hot", [500, 1])
def test_remove_repeats(docs, rows, hot):
    first = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49 if doc is not None else 0):
            first[data[i:i + 50]] = min(doc, first.get(data[i:i + 50], doc))
    want = []
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - 49 if doc is not None else 0) if first[data[i:i + 50]] < doc
                for j in range(i, i + 50)}
        want.append((doc, len(gone), sum(i - 1 not in gone for i in gone),
                     bytes(b for i, b in enumerate(data) if i not in gone)))
    got = [(*r[:3], bytes(r[3])) for r in repeats.remove_repeats(docs, hot=hot).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_link_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    made = [v.tolist() for v in np.repeat(base, 6, axis=0) + rng.normal(size=(72, 8)) * 0.25]
    made += [made[0], made[0], None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame(list(enumerate(made)), "vec_id bigint, embedding array<double>")
    good = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a, b in itertools.combinations(range(len(made)), 2) if good(made[a]) and good(made[b])
             and len(made[a]) == len(made[b]) and cosine(made[a], made[b]) >= 0.95]
    root = components(len(made), links)
    want = [(i, sum(i in pair for pair in links), root[i], root[i] == i) for i in range(len(made))]
    for pivots, ring in ((16, 4096), (3, 5)):
        assert sorted(map(tuple, vectors.link_vectors(table, 0.95, pivots, ring).collect())) == want


def test_rings_are_not_copied_for_each_partner(spark, monkeypatch):
    plans = {}

    def spy(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(vectors, "stored", spy)
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(9)], "vec_id bigint, embedding array<double>")
    vectors.link_vectors(table, ring=2)
    assert "Exchange hash" not in plans["vector-links"] and "Exchange Round" not in plans["vector-links"]


def test_encoding_equals_the_library(docs, rows):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = [(r[0], ",".join(map(str, library.encode(r[1] or ""))), library.decode(library.encode(r[1] or ""))) for r in rows]
    assert sorted(map(tuple, pieces.encode_texts(docs, model).collect()), key=str) == sorted(want, key=str)
    encode = pieces.encoder(model)
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(" \n\t▁ab,é日🙂\0<0>", k=rng.randint(0, 30)))
        ids = library.encode(text)
        assert encode(text.encode()) == (",".join(map(str, ids)), library.decode(ids).encode())


def test_license_templates():
    scan = licenses.scanner(licenses.TEMPLATES)
    assert scan(b"") == (0, 0, None, None, "", "", 0.0)
    assert scan("The MIT-License, é MIT license".encode())[:5] == (6, 2, 1, 4, "mit")
    assert scan(b"Licensed under CC BY-NC 4.0.")[5] == "cc-by-nc"
    assert scan(b"Licensed under CC BY 4.0.")[5] == "cc-by"
    assert scan(b"licensed under the terms of the GNU General Public License")[4:6] == ("gpl", "gpl")
    assert scan(b"copyright 2020 some body all rights reserved")[5] == "all-rights-reserved"
    assert scan(b"copyright a b c d e f g all rights reserved")[5] == ""


def test_license_names_against_brute_force():
    scan = licenses.scanner(licenses.TEMPLATES)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice(["MIT", "Apache", "license", "License", "general", "public", "é", "“", "”", "x"])
                       + rng.choice([" ", " ", "-", "\n", ""]) for _ in range(rng.randint(0, 12)))
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items()
                 if tuple(words[i:i + len(phrase)]) == phrase]
        places = [i for i, _ in found]
        assert scan(text.encode())[:5] == (len(words), len(found), min(places, default=None), max(places, default=None),
                                           ",".join(sorted({label for _, label in found})))
    assert scan("“MIT License”".encode())[1] == 0 and scan("“MIT License”".encode())[5] == "mit"


def test_whole_licenses():
    scan = licenses.scanner(licenses.TEMPLATES)
    def wording(label):
        text = next(t.wording for t in licenses.TEMPLATES if (t.label, t.certainty) == (label, 1.0))
        return re.sub(r"\{\d+\}", "some holder", re.sub(r"\[[^\]]*\] ?", "", text))
    for label in ("mit", "isc", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause"):
        text = wording(label)
        assert scan(text.encode())[5:] == (label, 1.0)
        style = label.split("-")[0] + "-style"
        for changed in (text.replace("copyright notice", "notice", 1), text[:400]):
            assert scan(changed.encode())[5:] == (style, 0.6)
    added = wording("mit").replace("the software is provided", "the software shall be used for good the software is provided")
    assert scan(added.encode())[5:] == ("mit-style", 0.6)
    assert scan(wording("mit").replace("as is", "“as is”").encode())[5:] == ("mit", 1.0)


def test_quality_counts():
    one = quality.judge()
    text = "a b c a b c é#\n\n x \n x \n x "
    assert one(text.encode())[:6] == (10, 11, 1, 2, 6, True)
    assert one(b"")[:7] == (0, 0, 0, 0, 0, True, False)
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(400))
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(200))
    assert one(prose.encode())[6] and not one(("same words here " * 300).encode())[6]
    assert not one(b" ".join(bytes(rng.choices(range(33, 127), k=40)) for _ in range(200)))[6]
    assert one(noise.encode())[7] > 0.5


def test_bad_stretches_in_long_texts():
    one = quality.judge()
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(3000)]
    prose = lambda size: " ".join(rng.choices(words, k=size))[:size].encode()
    chunk = quality.CHUNK
    noise = lambda size: base64.b64encode(rng.randbytes(size))[:size]  # made up for this test
    assert all(one(prose(10 * chunk + rest))[6] for rest in (0, 1, 20, 100, 300, 2000))
    for bad in (1, 5):
        assert not one(prose((10 - bad) * chunk) + noise(bad * chunk))[6]
        assert not one(prose((10 - bad) * chunk) + (b"one phrase again and again " * 1000)[:bad * chunk])[6]
    assert not one(prose(10 * chunk) + noise(2000))[6]


def test_url_rules_and_spread(spark):
    pages = [(1, "http://A.example.net/en/x?q", None), (2, "http://net/", ""), (3, None, None), (4, "no host", None),
             (5, "http://bad.net/x", '<a href="http://fine.com/">'), (6, "http://points.com/", '<a href="http://bad.net/x">'),
             (7, "http://x.org/fr/1", '<a href="//good.com/a">'), (8, "http://good.com", None), (8, "http://good.com", None)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r[0]: tuple(r[1:]) for r in urls.filter_urls(table).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("net", "/", "net/", "block")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[6][2:] == (None, "block") and got[8] == ("good.com", "", None, "allow")
    assert urls.filter_urls(table.limit(0)).count() == 0


def test_distrust_reaches_far_but_not_neighbours(spark):
    link = lambda host: f'<a href="http://{host}/">'
    pages = [(i, f"http://h{i}.com/", link(f"h{i - 1}.com")) for i in range(1, 13)] + [(13, "http://h0.com/", link("bad.net"))]
    pages += [(20, "http://bad.net/", None), (21, "http://spam.co.uk/", link("bad.net")), (22, "http://good.co.uk/", None),
              (23, "http://bob.github.io/", link("bad.net")), (24, "http://alice.github.io/", link("good.co.uk"))]
    pages += [(100 + i, f"http://fan{i}.com/", link("famous.net")) for i in range(300)] + [(99, "http://famous.net/", None)]
    got = {r["page_id"]: r["verdict"] for r in urls.filter_urls(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert all(got[i] == "block" for i in (*range(1, 14), 20, 21, 23, 99))
    assert got[22] == got[24] == "allow" and all(got[100 + i] == "allow" for i in range(300))


def test_mix_reaches_its_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for source in ("s1", "s2", None):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2
    assert mixing.targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 60, 2) == {"a": 20, "b": 40}


def test_mixed_documents_are_in_order(spark):
    rows = [(i, "word " * (1 + i % 7), f"s{i % 3}") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    settings = {"budget": 0.6, "repeats": 1}
    finish = {r["doc_id"]: r["virtual_finish"] for r in mixing.mix_sources(table, **settings).collect()}
    parts = mixing.mixed_documents(table, ranges=4, **settings).rdd.glom().collect()
    order = [(finish[r["doc_id"]], r["doc_id"]) for part in parts for r in part]
    assert all(parts) and len(parts) == 4 and order == sorted(order)


def test_boilerplate_lines(spark):
    notice = "All pages carry this notice"
    rows = [(i, f"{notice}\nown text number {i} which nobody else has written\nof", f"site{i}") for i in range(8)]
    rows += [(20 + i, f"one site repeats this line\nmore of it {i} and so on", "same") for i in range(8)]
    rows += [(40 + i, notice, f"site{i}") for i in range(3)] + [(50, None, None)]
    got = {r["doc_id"]: r for r in lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert got[0]["text"] == "own text number 0 which nobody else has written\nof" and got[0]["n_removed"] == 1
    assert got[20]["text"] == rows[8][1] and got[40]["text"] == notice and got[50]["text"] is None


def test_boilerplate_that_fills_most_of_a_page(spark):
    notice = "All pages of every site carry this long notice"
    copy = [f"sentence {i} of an article that many sites print" for i in range(6)]
    rows = [(i, f"own {i} words\n{notice}\nmore {i}", f"site{i}") for i in range(8)]
    rows += [(20 + i, "\n".join(copy), f"site{i}") for i in range(8)]
    rows += [(40, "\n".join([*copy, notice]), "site9")]
    got = {r["doc_id"]: r["text"] for r in lines.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(got[i] == f"own {i} words\nmore {i}" for i in range(8))
    assert all(got[i] == "\n".join(copy) for i in (*range(20, 28), 40))


def test_footers_and_short_lines_go(spark):
    footer = ["Follow us on all channels today", "Terms of use and privacy notice", "Made with care in our town", "Contact the editors by mail"]
    rows = [(i, "\n".join([f"own {i} text of a short page", *footer, "Privacy policy", "}"]), f"site{i}") for i in range(30)]
    rows += [(100 + i, f"page {i} has words\nPrivacy policy", "one") for i in range(3)] + [(200, "\n".join(footer), "site1")]
    got = {r["doc_id"]: r["text"] for r in lines.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(got[i] == f"own {i} text of a short page\n}}" for i in range(30))
    assert got[101] == "page 1 has words" and got[200] == "\n".join(footer)


def test_long_texts(spark):
    """A token of 5 MB, and 100,000 lines half of which are shared."""
    assert toxicity.letters("=" * 5_000_000 + "word" + "-" * 5_000_000) == "word"
    shared = [f"line {i} that many sites have" for i in range(500)]
    rows = [(i, "\n".join(x for k in range(50_000 if i == 0 else 500) for x in (f"own {i} {k} words here now", shared[(k + i) % 500])), f"s{i}")
            for i in range(7)]
    got = lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    first = got.where("doc_id = 0").first()
    assert first["n_lines"] == 100_000 and first["n_removed"] == 50_000


def test_clashing_columns_and_null_ids(spark):
    rows = [(None if i % 4 == 0 else i, f"text number {i} " * (1 + i % 5), f"s{i % 3}", 1, 2, 3) for i in range(60)]
    rows += [rows[1], (None, None, None, 1, 2, 3), (100, "", "s0", 1, 2, 3)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _doc int, _kept int, times int")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    cleaned = lines.drop_boilerplate(table)
    assert cleaned.columns == [*table.columns, "n_lines", "n_removed"] and cleaned.count() == len(rows)
    assert toxicity.drop_toxic(table, labels).count() == len(rows)
    assert jaccard.drop_near_copies(table).columns == table.columns
    mix = mixing.mixed_documents(table)
    words = sum(len(r["text"].split()) for r in mix.collect())
    taken = sum(r["taken"] for r in mixing.mix_sources(table).collect())
    assert mix.columns == table.columns and abs(words - taken) <= 45  # three documents taken in part


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = toxicity.toxicity_report(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    pairs = [(r["toxic"], r["predicted"]) for r in scores.join(labels, "doc_id").collect()]
    assert sum(p for t, p in pairs if t) >= 0.85 * sum(t for t, _ in pairs)
    assert sum(p for t, p in pairs if not t) <= 0.01 * len(pairs)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    vecs = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (jaccard.jaccard_components(none), repeats.remove_repeats(none), vectors.link_vectors(vecs),
                   licenses.scan_licenses(none), quality.quality_rules(none), mixing.mix_sources(none),
                   lines.drop_boilerplate(none), toxicity.score_toxicity(none, labels),
                   pieces.encoding_digests(none, pieces.read_model())):
        assert result.count() == 0
