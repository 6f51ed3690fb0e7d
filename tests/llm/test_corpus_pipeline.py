"""The stages of the corpus pipeline on made-up documents with odd rows and columns."""

import collections

import numpy as np

import corpus_pipeline
from spokewise.llm import source_mixing

RNG = np.random.default_rng(5)
SYLLABLES = "the of and ing er on re an ti es to in".split()


def prose(words):
    return " ".join("".join(RNG.choice(SYLLABLES, RNG.integers(1, 4))) for _ in range(words))


def test_all_stages_take_odd_rows_and_columns(spark, tmp_path):
    """Null and repeated ids, repeated rows, and columns named like those the stages use."""
    passage = prose(40)
    texts = [prose(120) for _ in range(40)] + [passage + prose(100), prose(100) + passage, None, "", "word " * 500]
    rows = [(None if i % 7 == 0 else i // 2, text, "en", f"s{i % 3}" if i % 4 else None, len(text or ""), 1.5, "x", 7, "mine")
            for i, text in enumerate(texts)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "target double, verdict string, size int, row_key string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        kept = table
        for stage, function in corpus_pipeline.STAGES[:-1]:
            before = kept.count()
            kept = spark.createDataFrame(function(spark, kept, str(tmp_path)).collect(), docs.schema)
            assert kept.columns == docs.columns
            assert stage == "source_mixing" or kept.count() <= before
            assert kept.where("row_key <> 'mine' or verdict <> 'x' or size <> 7 or target <> 1.5").isEmpty()
            if stage == "simhash_near_dedup" and name == "full":
                assert kept.count() == kept.select("text").distinct().count() >= 40
            if stage == "repeated_passages":
                assert kept.where("text is null or trim(text) = '' or n_chars <> char_length(text)").isEmpty()
        coded = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
        assert coded.count() == kept.count() and coded.where("not round_trip").isEmpty()


def test_rows_without_an_id_and_repeated_rows_meet_their_targets(spark):
    rows = [(None, "a", 100)] * 900 + [(5, "b", 10)] * 400 + [(i, "b", 10) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mixing.mix_sources(docs, "size", "source", (1, 2)).collect()
    assert collections.Counter((r.doc_id, r.source) for r in mixed) == collections.Counter((i, s) for i, s, _ in rows)
    for source in "ab":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * r.times for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(0 <= r.times <= 3 for r in own)


def test_a_very_long_text_does_not_widen_the_knapsack():
    sizes = np.array([20_000_000, 700, 300, 7])
    taken = source_mixing.fit_budget(sizes, np.array([3, 40_000, 50_000, 9_000]), 43_000_000)
    assert abs(taken @ sizes - 43_000_000) < 10
