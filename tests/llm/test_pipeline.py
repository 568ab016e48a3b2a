"""All stages of the corpus pipeline, one after the other."""

import corpus_pipeline
from wearspark.llm import language, near_duplicates
from wearspark.sources.tables import read_table


def test_every_stage_works_on_what_the_one_before_kept(spark, root):
    tables = f"{root}/sf0.001"
    docs = read_table(spark, tables, "documents")
    known = {r[0] for r in language.keep_recognised(docs, language.train(docs)).select("doc_id").collect()}
    labelled = {r[0] for r in docs.filter("lang is not null and text rlike '[A-Za-z]'").select("doc_id").collect()}
    assert labelled <= known
    first = {r[0] for r in near_duplicates.near_duplicate_groups(docs.filter(docs["doc_id"].isin(*known))).filter("kept").select("doc_id").collect()}
    stored = corpus_pipeline.run(spark, tables).collect()
    assert stored and {r["doc_id"] for r in stored} <= first
    at = 0
    for r in sorted(stored, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
