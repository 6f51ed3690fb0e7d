"""Text operators on small made-up rows, compared with brute force."""

import collections
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from spokewise.llm import (byte_bpe, language_id, quality_classifier, quality_rules, sharding, simhash_dedup,
                           source_mixing, substring_dedup, url_filter, vector_search)
from spokewise.llm.text_hashing import text_blocks

RNG = np.random.default_rng(7)
SYLLABLES = "the of and ing er on re an ti es to in".split()


def prose(words, syllables=SYLLABLES):
    return " ".join("".join(RNG.choice(syllables, RNG.integers(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t", "a", "é ü\nß", "same line\nsame line\n\nsame line", "x " * 300, "#*$ %&|<> ok", prose(4000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near copies, exact copies, odd texts, and a passage that documents share."""
    passage = prose(60)
    texts = [*ODD_TEXTS, *[prose(80) for _ in range(30)]]
    texts += [texts[12], texts[12], texts[13] + " more", passage + prose(40), prose(30) + passage]
    rows = [(i, text, ("en", "fr", None)[i % 3], f"s{i % 4}" if i % 5 else None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()


def test_quality_measures_match_regular_expressions():
    blocks = [quality_rules.measures(data, offsets) for _, data, offsets in text_blocks(pa.array(ODD_TEXTS))]
    for i, text in enumerate(ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(covered))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert tuple(int(blocks[0][name][i]) for name in names) == expected


def test_classifiers_learn_and_handle_missing_labels(spark):
    rows = [(i, prose(60) if i % 2 else "BUY!! " * 40 + prose(9), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(table.where("doc_id < 300"), table)
    held = table.where("doc_id >= 300").select("quality", quality_classifier.score("text", model).alias("p")).collect()
    assert all((row.p >= 0.5) == (row.quality == 1) for row in held)
    rules = quality_rules.train(table, table)
    verdicts = table.select("quality", quality_rules.judge("text", rules).alias("v")).collect()
    assert all(row.v.kept == (row.quality == 1) for row in verdicts)
    empty = quality_classifier.train(table, table.limit(0))
    assert table.limit(1).select(quality_classifier.score("text", empty)).first()[0] == pytest.approx(0.5)


def test_language_is_identified(spark):
    kinds = {"aa": "ka ki ko ku".split(), "bb": "lem nor sut pid".split()}
    rows = [(i, prose(40, kinds[lang]), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(table.where("doc_id < 80"))
    found = table.select("lang", language_id.identify("text", models).alias("f")).collect()
    assert all(row.lang == row.f.language and 0.5 < row.f.confidence <= 1 for row in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert {r.f.language for r in odd.select(language_id.identify("text", models).alias("f")).collect()} == {"und"}
    assert language_id.train(table.limit(0)).languages == []


def test_bpe_equals_tiktoken_and_survives_edits(docs):
    ranks = byte_bpe.read_ranks()
    vocabulary = byte_bpe.Vocabulary(ranks)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    coded = docs.select("text", byte_bpe.encode_and_decode("text", ranks).alias("c")).collect()
    for row in coded:
        assert row.c.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.c.decoded).decode() == (row.text or "")
    encoding = byte_bpe.PrefixEncoding(vocabulary, b"the readings of")
    encoding.append(b" another day")
    encoding.replace(4, 8, b"writ")
    assert encoding.data == b"the writings of another day"
    assert [vocabulary.tokens[t] for t in encoding.tokens()] == vocabulary.merge(encoding.data)


def test_shards_are_even_and_move_little(spark):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(rows, "doc_id", 8).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", 9).collect()}
    slots = collections.defaultdict(list)
    for shard, slot in before.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(375)) for s in slots.values()) and len(slots) == 8
    assert sum(before[i][0] != after[i] for i in before) < 0.3 * len(before)


def test_near_duplicates_equal_brute_force(docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    prints = {row.doc_id: fingerprint(row.text) for row in rows}
    classes = {i: i for i in prints}
    for _ in prints:
        classes = {i: min(classes[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = simhash_dedup.near_duplicates(docs, 4, 4).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component for r in found} == classes


def test_one_row_of_each_near_duplicate_class_is_kept(spark):
    a, b, c, d = (prose(200) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (4, c), (3, c), (None, c), (5, d), (5, d + " "),
            (None, d)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.strip()) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (3, c), (5, d)], key=str)


def assert_repeats_are_cut(docs):
    found = {r.doc_id: r.repeats for r in substring_dedup.remove_repeats(docs, 100).collect()}
    seen = set()
    for row in docs.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        assert bytes(found[row.doc_id].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert found[row.doc_id].n_removed == sum(gone)
        assert found[row.doc_id].n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_repeated_passages_equal_brute_force(docs):
    assert_repeats_are_cut(docs)


def test_an_anchor_of_very_many_runs_is_not_joined_at_once(spark, monkeypatch):
    """A made-up log with one template on every line, and some of its lines in other texts."""
    compare = substring_dedup.repeated_windows

    def limited(segments, length):
        assert sum(map(len, segments)) < 150_000
        return compare(segments, length)

    monkeypatch.setattr(substring_dedup, "repeated_windows", limited)
    monkeypatch.setattr(substring_dedup, "CROWDED", 2_000, raising=False)
    lines = [f"{i * 7919 % 100_003:06} the request was handled by the usual worker without any delay or fault\n"
             for i in range(3000)]
    texts = ["".join(lines), "".join(lines[40:60]) + prose(50), prose(50) + "".join(lines[50:70]), prose(90)]
    assert_repeats_are_cut(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_texts_that_share_an_id_or_have_none_are_cut_apart(spark):
    passage, own = prose(60), [prose(300 - 50 * i) + str(i) for i in range(4)]
    rows = [(None, own[0]), (None, own[1] + passage), (7, own[2]), (7, own[3] + passage), (8, passage)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.text: bytes(r.repeats.kept).decode() for r in substring_dedup.remove_repeats(table, 100).collect()}
    assert found == {own[0]: own[0], own[1] + passage: own[1] + passage, own[2]: own[2],
                     own[3] + passage: own[3], passage: ""}


def test_budget_is_fitted_and_targets_are_limited(docs):
    taken = source_mixing.fit_budget(np.array([3, 5, 11]), np.array([4, 10, 7]), 68)
    assert taken @ np.array([3, 5, 11]) == 68 and (taken <= [4, 10, 7]).all()
    assert source_mixing.target_sizes([10, 100, 100], [1, 1, 1]) == [30, 90, 90]
    sized = docs.selectExpr("doc_id", "source", "coalesce(length(text), 0) as size")
    rows = source_mixing.mix_sources(sized, "size", "source", (1, 2, 3)).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert all(0 <= r.times <= 3 for r in own)
        assert abs(sum(r.size * r.times for r in own) - own[0].target) <= max(r.size for r in own)


def test_rules_are_found_by_their_rarest_word(spark):
    rules = [url_filter.UrlRule("net/", "||net/"), url_filter.UrlRule("a.net/x/", "||a.net/x/", "allow"),
             url_filter.UrlRule("casino", "^casino^")]
    urls = ["http://B.a.NET/x/1?q", "http://a.net/y", "http://a.net", "http://my-casino.org/", "http://casinos.org/",
            "no scheme", None]
    host, path = url_filter.host_and_path("url")
    table = spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("h"), path.alias("p"))
    table = table.selectExpr("h", "p", "concat(h, p) as address")
    counts = url_filter.word_counts(table, "address", rules)
    found = [r.j.rule for r in table.select(url_filter.judge("address", rules, counts).alias("j")).collect()]
    assert found == ["a.net/x/", "net/", None, "casino", None, None, None]


def test_thousands_of_rules_from_a_table_judge_like_trying_each(spark):
    """The rules and addresses are made up: hosts, paths and words from one small vocabulary."""
    words = [f"w{i}" for i in range(400)]

    def word():
        return str(RNG.choice(words))

    patterns = {f(word(), word()) for _ in range(1500) for f in (
        lambda a, b: f"||{a}.com/", lambda a, b: f"||{a}.com/{b}/", lambda a, b: f"^{a}^{b}^", lambda a, b: f"/{a}*{b}.")}
    rows = [(p, "allow" if i % 7 == 0 else None) for i, p in enumerate(sorted(patterns))] + [(None, "block")]
    rules = url_filter.read_rules(spark.createDataFrame(rows * 2, "pattern string, verdict string"))
    assert len(rules) == len(patterns) > 4000
    addresses = [f"{word()}.{word()}.com/{word()}/{word()}.html" for _ in range(150)] + [None, "", "w1.com/"]
    table = spark.createDataFrame([(a,) for a in addresses], "address string")
    counts = url_filter.word_counts(table, "address", rules)
    assert counts["w1"] == sum("w1" in re.findall(r"[a-z0-9]+", a or "") for a in addresses)
    found = [r.j for r in table.select(url_filter.judge("address", rules, counts).alias("j")).collect()]
    tried = [(rule, rule.expression()) for rule in rules]
    for address, own in zip(addresses, found):
        fits = [rule for rule, expression in tried if expression.search(address or "")]
        best = max(fits, key=lambda rule: len(rule.pattern), default=None)
        assert (own.rule, own.verdict) == ((best.name, best.verdict) if best else (None, None))
    assert sum(own.rule is not None for own in found) > 20
    assert url_filter.read_rules(spark.createDataFrame([], "pattern string")) == []


def test_finer_grids_find_the_same_near_duplicates(spark):
    """Chains of made-up fingerprints that differ in a few bits, among random ones."""
    prints = [int(x) for x in RNG.integers(-1 << 63, 1 << 63, 600)]
    for _ in range(400):
        changed = prints[int(RNG.integers(len(prints)))]
        for bit in RNG.choice(63, int(RNG.integers(1, 7)), replace=False):
            changed ^= 1 << int(bit)
        prints.append(changed)
    prints = sorted(set(prints))
    label = list(range(len(prints)))
    unsigned = np.array(prints, np.int64).view(np.uint64)
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(unsigned ^ unsigned[i]) <= 4):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label] if low != high else label
    nodes = spark.createDataFrame(list(zip(prints, range(len(prints)))), "fingerprint long, node long")
    for groups in (None, 7, 8):
        found = simhash_dedup.fingerprint_classes(nodes, 4, groups).collect()
        assert {r.fingerprint: r.component for r in found} == dict(zip(prints, label))
    assert [simhash_dedup.grid_groups(n, 4) for n in (0, 10**6, 10**8, 10**10)] == [6, 6, 8, 8]


def test_unwanted_words_are_found_in_capitals(spark):
    table = spark.createDataFrame([("example.com/Casino/",), ("example.com/casino/",), ("example.com/Casinos/",)], "a string")
    assert [r.j.rule for r in table.select(url_filter.judge("a", url_filter.UNWANTED, {}).alias("j")).collect()] == [
        "casino", "casino", None]
    assert not url_filter.UrlRule("x", "||example.com/de/").expression().search("example.com/DE/")


def test_nearest_vectors_are_mostly_found(spark):
    vectors = RNG.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for row in vector_search.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    hits = 0
    for i in range(0, 1500, 20):
        scores = vectors.astype(float) @ vectors[i].astype(float)
        best = [j for j in np.lexsort((np.arange(1500), -scores)) if j != i][:10]
        hits += len(set(best) & set(found[i]))
    assert len(found) == 75 and hits >= 0.9 * 750
    assert vector_search.nearest(table.limit(0), table, 10).count() == 0


def test_many_neighbours_are_found_if_asked_for(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(400, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert vector_search.nearest(table, table.where("vec_id < 3"), 200).count() == 600
