"""Boilerplate removal against a plain count of sites, and the pipeline from end to end on made-up documents."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartwright.llm import line_dedup, near_duplicates
from chartwright.session import checkpoint_root


def test_lines_against_a_plain_count(spark):
    made = random.Random(8)
    lines = [f"line {i}" for i in range(30)] + ["", "  ", " line 1 ", "ä"]
    rows = [(made.choice([i, i, None]), made.choice([None, *["\n".join(made.choices(lines, weights=range(34, 0, -1), k=made.randint(0, 6)))] * 9]),
             made.choice([None, *[f"s{k}" for k in range(14)]])) for i in range(150)]
    rows += rows[:5]
    sites, first = defaultdict(set), {}
    for key, text, site in rows:
        for place, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites[line.strip(" ")].add(site)
                order = (key is not None, key or 0)
                first[line.strip(" ")] = min((*order, place), first.get(line.strip(" "), (*order, place)))
    common = {x for x, held in sites.items() if len(held - {None}) >= 10}
    assert 3 < len(common) < len(sites) - 3
    table = spark.createDataFrame([(*x, 1, 2, "x") for x in rows], "doc_id bigint, text string, source string, _owner int, _key int, _gone string")
    out = line_dedup.drop_widespread_lines(table)
    assert out.columns == [*table.columns, "n_removed_lines"]
    got = sorted((repr((x.doc_id, x.source)), x.text or "", x.n_removed_lines) for x in out.collect() if x.doc_id is not None)
    want = []
    for key, text, site in rows:
        kept = [x for place, x in enumerate((text or "").split("\n")) if x.strip(" ") not in common or (True, key, place) == first[x.strip(" ")]]
        if key is not None:
            want.append((repr((key, site)), "\n".join(kept), len((text or "").split("\n")) - len(kept)))
    assert got == sorted(want)
    assert out.count() == len(rows) and line_dedup.drop_widespread_lines(table.limit(0)).count() == 0


def test_one_of_each_keeps_rows_without_a_key(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(3, text), (2, text), (None, text), (5, "other"), (5, "other")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame([(*x, 0) for x in rows], "doc_id bigint, text string, key int"))
    assert sorted(repr(x.doc_id) for x in kept.collect()) == ["2", "5", "5", "None"]


def test_whole_pipeline(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no vocabulary files")
    made = random.Random(2)
    words = "the of and to in is that it for was on are as with his they at be this have from or one had by word but not what all were we when your can said".split()

    def story(n):
        return "\n".join(" ".join(made.choices(words, k=11)).capitalize() + "." for _ in range(n))

    passage = " ".join(made.choices(words, k=40))
    footer = "All rights reserved by the owners of this site."
    stories = {i: story(20) for i in range(60)}
    texts = {i: f"{text}\n{footer}" for i, text in stories.items()}
    texts |= {100 + i: texts[7] for i in range(15)} | {200: f"{story(9)}\n{passage}\n{story(9)}", 201: "%%% ### <<<", 202: None}
    docs = spark.createDataFrame([(i, t, "en", f"site{i}", len(t or "")) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(os.listdir(root)) - before) == 1            # only the result is left
    got = {x.doc_id for x in packed.select("doc_id").distinct().collect()}
    assert got == set(stories)
    assert packed.groupBy("doc_id").agg(F.sum("tokens").alias("n")).filter("n < 200").count() == 0
