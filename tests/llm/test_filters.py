"""Quality rules, importance sampling, language-model scores, benchmark items, URLs and licences."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docloom.llm.decontamination import build_index, leaked_items, search
from docloom.llm.license_scan import NOTICES, find_licenses, train
from docloom.llm.lm_scoring import ORDER, STRENGTH, score_documents
from docloom.llm.quality_rules import judge_quality
from docloom.llm.quality_sampling import sample_by_importance, top_k_bound
from docloom.llm.url_filter import judge_urls, rejected_templates

from .conftest import split


def counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), n < 20 or 100 * len(repeated) > 30 * n)


def test_rule_counts_equal_brute_force(documents, texts):
    rows = judge_quality(documents).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {k: counts(t) for k, t in texts}
    assert not any(r.kept and r.base_failed for r in rows)


def test_thresholds_follow_the_source(spark):
    """Signs in every word are normal in one source and far out in another."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    prose = lambda sign: " ".join(w + sign for w in rng.sample(words, 60))
    rows = [(k, prose("|"), "en", "tables") for k in range(300)] + [(1000 + k, prose(""), "en", "news") for k in range(300)] + [(2000, prose("|"), "en", "news")]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).where("kept").collect()}
    assert kept == {r[0] for r in rows} - {2000}


def test_rules_keep_the_row_and_take_odd_tables(documents, no_documents):
    kept = judge_quality(documents, keep_columns=True).where("kept").select("row.*")
    assert kept.columns == documents.columns and kept.exceptAll(documents).count() == 0
    assert judge_quality(no_documents).count() == 0
    assert judge_quality(documents.union(documents)).count() == 2 * documents.count()


def test_rules_run_no_python(documents):
    plan = judge_quality(documents)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


@pytest.mark.parametrize("block_bytes", [1 << 30, 5_000])
def test_scores_equal_a_plain_automaton(documents, texts, block_bytes):
    """The plain form keeps all states in one table and walks each text token by token."""
    rows = {r.doc_id: r for r in score_documents(documents, block_bytes=block_bytes).collect()}
    tokens = {k: [*split(t), None] for k, t in texts}
    held_out = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in tokens}
    count = Counter()
    for own in (own for k, own in tokens.items() if not held_out[k]):
        for end in range(1, len(own) + 1):
            count.update(tuple([None, *own][start : end + 1]) for start in range(max(end + 1 - ORDER, 0), end + 1))
    n, v = sum(c for g, c in count.items() if len(g) == 1), sum(len(g) == 1 for g in count)
    root = lambda w: (count[(w,)] + 0.5) / (n + 0.5 * (v + 1))

    def likely(state, w):
        if not state:
            return root(w)
        strength = STRENGTH[len(state) - 1]
        return (count[(*state, w)] + strength * likely(state[1:], w)) / (count[state] + strength)

    for k, own in tokens.items():
        score, state = 0.0, (None,)
        for w in own:
            score += math.log10(likely(state, w))
            state = (*state, w)[1 - ORDER :]
            while state and not count[state]:
                state = state[1:]
        r = rows[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[k], len(own), sum(count[(w,)] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10(root(w)) for w in own)) and r.score == pytest.approx(score)


def test_runs_seen_in_training_score_higher(spark):
    known = "a b a c b a".split()
    train = [(k, " ".join(known[k % 3 :])) for k in range(40) if zlib.crc32(str(k).encode()) % 5 != 1]
    held_out = [k for k in range(1000, 2000) if zlib.crc32(str(k).encode()) % 5 == 1]
    asked = dict(zip(held_out, ["a b", "a b a", "a b b", "a b c", "a b unseen"]))
    rows = score_documents(spark.createDataFrame([*train, *asked.items()], "doc_id bigint, text string")).collect()
    assert len(rows) == len(train) + len(asked) and all(r.score < 0 for r in rows)
    scores = {asked[r.doc_id]: r.score for r in rows if r.doc_id in asked}
    assert scores["a b a"] > scores["a b c"] > scores["a b unseen"]


def test_scores_of_odd_tables(documents, no_documents):
    assert score_documents(no_documents).count() == 0
    only_held_out = documents.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
    rows = score_documents(only_held_out.union(only_held_out)).collect()
    assert len(rows) == 2 * only_held_out.count() and all(r.n_known == 0 and r.train_tokens == 0 for r in rows)


def test_sampling_tells_good_from_bad(spark):
    """Held-out accuracy on made-up texts: bad ones have a few words of their own."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeiou", k=4)) for _ in range(200)]
    rows, labels = [], []
    for k in range(1500):
        bad = k % 4 == 0
        rows.append((k, " ".join([*rng.choices(vocabulary, k=80), *(["junkword", "trashword"] * 3 * bad)])))
        if k % 3:
            labels.append((k, int(not bad), 0))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    drawn = {r.doc_id for r in sample_by_importance(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()}
    unlabelled = [k for k in range(0, 1500, 3)]
    right = np.mean([(k in drawn) == (k % 4 != 0) for k in unlabelled])
    assert right > 0.9 and abs(len(drawn) - 1125) < 15


def test_sampling_of_odd_tables(spark, documents, no_documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert sample_by_importance(documents, none).count() == documents.count()
    assert sample_by_importance(no_documents, none).count() == 0


def test_top_k_bound_is_exact(spark):
    values = [((k * 7919) % 100_003) ** 2 / 1e5 for k in range(30_000)]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 777, 29_000):
        assert top_k_bound(keys, k) == sorted(values, reverse=True)[k - 1]


def test_search_equals_scoring_every_item():
    rng = random.Random(6)
    items = [(k, " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randint(6, 60)))) for k in range(400)]
    index = build_index(items)
    draw = np.random.default_rng(0)
    for threshold in (0.05, 0.15, 0.4):
        for _ in range(60):
            terms = np.unique(draw.integers(0, len(index.terms), 60))
            scores = np.zeros(len(items))
            for t in terms:
                scores[index.items[index.first[t] : index.first[t + 1]]] += index.weights[index.first[t] : index.first[t + 1]]
            assert sorted(i for i, _ in search(index, terms, threshold)) == np.flatnonzero(scores >= threshold + 1e-12).tolist()


def test_benchmark_items_are_found_where_they_are(spark, documents, texts):
    words = dict(texts)[79].split()
    items = [(1, " ".join(words[9_000:9_040])), (2, " ".join(words[100:115][::-1])), (3, None), (4, "one two"), (5, dict(texts)[7])]
    leaked = leaked_items(documents, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in leaked.collect()} == {(79, 1), (7, 5)}


def test_benchmark_items_in_capitals(spark):
    item = "où est né le château près de l'église à côté du vieux marché"
    docs = spark.createDataFrame([(1, f"avant {item.upper()} après")], "doc_id bigint, text string")
    found = leaked_items(docs, spark.createDataFrame([(3, item)], "item_id bigint, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 3)]


def test_benchmark_items_of_common_words_only(spark):
    rng = random.Random(8)
    words = "what is the sum of two and three plus four minus five".split()  # made-up questions of the same few words
    items = [(k, " ".join(rng.sample(words, 11))) for k in range(60)]
    docs = spark.createDataFrame([(k, f"{'before ' * 99 * k}{item} after") for k, item in items], "doc_id bigint, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k, _ in items}
    equal = spark.createDataFrame([(k, items[0][1]) for k in range(3)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, equal).collect()} == {(0, k) for k in range(3)}


def test_benchmark_of_odd_tables(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "five words are in here")], "item_id bigint, text string")
    assert leaked_items(no_documents, items).count() == 0
    assert leaked_items(documents, items.where("item_id = 2")).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


@pytest.mark.parametrize(
    ("url", "want"),
    [
        (None, ("", "", None, "allow")),
        ("no scheme", ("", "", None, "allow")),
        ("http://COM/x", ("com", "/x", "com/", "allow")),
        ("http://com", ("com", "", None, "allow")),
        ("a://b.example.com/en/1?q", ("b.example.com", "/en/1", "example.com/en/", "block")),
        ("a://www.example.com/en/1#t", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("a://xnet/es/", ("xnet", "/es/", None, "allow")),
        ("a://x.net?/es/", ("x.net", "", None, "allow")),
        ("a://b://c.net/es/", ("b:", "//c.net/es/", None, "allow")),
    ],
)
def test_url_rules(spark, url, want):
    pages = spark.createDataFrame([(1, url)], "page_id bigint, url string")
    assert [tuple(r)[1:] for r in judge_urls(pages, RULES).collect()] == [want]


def test_url_templates_learn_from_labels(spark):
    known = [(f"http://h.org/spam/{k}", True) for k in range(50)] + [(f"http://h.org/ok/{k}", False) for k in range(50)]
    known += [(f"http://slugs.org/{chr(97 + k % 26)}{chr(97 + k // 26)}/x", True) for k in range(120)]
    labelled = spark.createDataFrame(known, "url string, blocked boolean")
    urls = ["http://h.org/spam/77", "http://h.org/ok/99", "http://h.org/new/1", "http://slugs.org/aa/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, [], labelled).collect()} == {0: "block", 1: "allow", 2: "allow", 3: "block"}
    assert judge_urls(pages.where("page_id > 9"), RULES).count() == 0


def test_url_templates_equal_a_plain_tree(spark):
    rng = random.Random(12)
    rows = []
    for _ in range(3000):
        host = f"h{int(rng.paretovariate(0.8)) % 40}.org"
        section = rng.choice(["shop", "news", "spam", "a", "b"])
        path = [section, *("".join(rng.choices("xyz", k=rng.choice([1, 5]))) for _ in range(rng.choice([0, 1, 1, 2, 6])))]
        bad = rng.random() < {"spam": 0.97, "shop": 0.5}.get(section, 0.02) or host == "h3.org"
        rows.append((host, path, rng.choice([None, bad])))
    places, nodes, seen = Counter(), {}, Counter()
    for host, path, _ in rows:
        places.update((host, k, s) for k, s in enumerate(path))
        seen.update((host, k) for k in range(len(path)))
    template = lambda host, path: tuple(s if s == "a" or 50 * places[host, k, s] >= seen[host, k] else "*" for k, s in enumerate(path))
    line = lambda host, t: [(h, t[:d]) for h in ("", host) for d in [*(d for d in (1, 2, 4, 8) if d < len(t)), len(t)]]
    for host, path, bad in rows:
        for node in line(host, template(host, path)) if bad is not None else ():
            n, m = nodes.get(node, (0, 0))
            nodes[node] = n + 1, m + bad
    labels = [bad for *_, bad in rows if bad is not None]
    want = set()
    for host, path, _ in rows:
        share = sum(labels) / len(labels)
        for n, m in (nodes[node] for node in line(host, template(host, path)) if node in nodes):
            if abs(m / n - share) > 2 * math.sqrt(share * (1 - share) / n):
                share = (m + 10 * share) / (n + 10)
        if share >= 0.8:
            want.add((host, tuple(path)))
    found = rejected_templates(spark.createDataFrame(rows, "host string, segments array<string>, blocked boolean"), ["a"])
    assert {(r.host, tuple(r.segments)) for r in found.collect()} == want and 100 < len(want) < 2000


def test_rules_do_not_speak_for_their_neighbours(spark):
    """Blocked sections of a large host say nothing of its other sections."""
    word = lambda k: chr(97 + k % 26) + chr(97 + k // 26) + "q"
    urls = [f"http://big.net/{word(k)}/p" for k in range(640)] + [f"http://big.net/es/{word(k)}" for k in range(12)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    assert {r.page_id for r in judge_urls(pages, RULES).where("verdict = 'block'").collect()} == set(range(640, 652))


def test_licences(spark, documents, no_documents):
    model = train(documents.where("doc_id < 40").select(F.col("text").alias("line")))
    lines = [(k, family, f"Some text.\n{notice}\nmore") for k, (family, notice) in enumerate((f, n) for f, own in NOTICES.items() for n in own)]
    odd = [(89, "none", "You need a license to drive."), (90, "unknown", "This software is licensed under the Eclipse Public License, version 2.0."), (91, "gpl", "Before it. THIS WORK IS LICENSED under the GNU General Public License, version 3. " + "And on. " * 400)]
    docs = spark.createDataFrame([*lines, *odd], "doc_id bigint, want string, text string")
    found = find_licenses(docs, model).join(docs, "doc_id").collect()
    assert [(r.doc_id, r.family) for r in found if r.family != r.want] == [] and len(found) == len(lines) + 2
    wrapped = [(k, family, "Intro.\n\n" + "\n".join(re.findall(r".{1,40}(?:\s|$)", notice)) + "\n \nEnd.") for k, family, notice in
               ((k, f, n) for k, (f, n) in enumerate((f, n) for f, own in NOTICES.items() for n in own))]
    again = find_licenses(spark.createDataFrame(wrapped, "doc_id bigint, want string, text string"), model).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in again} == {(k, 1, f) for k, f, _ in wrapped}
    assert find_licenses(documents, model).count() == 0 and find_licenses(no_documents, model).count() == 0
