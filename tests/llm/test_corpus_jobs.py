"""The corpus jobs and the pipeline on empty tables and on columns with awkward names."""

import corpus_pipeline
from tests.llm.corpus import SCHEMA, odd_rows, prose
from tillwise.llm import jobs


def test_empty_tables_give_no_rows(spark, tmp_path):
    schemas = {"documents": SCHEMA, "pages": "page_id long, url string, html string", "labels": "doc_id long, quality int, toxic int",
               "embeddings": "vec_id long, embedding array<float>, label int"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.exact_copies, jobs.page_texts, jobs.personal_data_spans, jobs.repeated_passages, jobs.length_packing, jobs.near_copies,
                jobs.minimax_shards, jobs.languages, jobs.quality_verdicts, jobs.source_audit, jobs.linked_embeddings, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_stages_keep_columns_of_any_name(spark):
    # Made-up addresses.
    rows = [*odd_rows(), (50, f"{prose(9)} write to someone@example.org"), (51, prose(10))]
    docs = spark.createDataFrame([(i, t, "en" if k % 2 else None, "web", 1) for k, (i, t) in enumerate(rows)], SCHEMA).selectExpr(
        "*", "doc_id * 2 as score", "'a' as lang_pred", "'b' as candidates", "'c' as spans", "'d' as row", "'e' as rejected", "'f' as `a.b`")
    extra = ["score", "lang_pred", "candidates", "spans", "row", "rejected", "`a.b`"]
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known.schema.names == docs.schema.names and {r.lang for r in known.collect()} == {"en"}
    clean = corpus_pipeline.without_personal_data(spark, known, "")
    assert clean.schema.names == docs.schema.names
    before = sorted(map(str, docs.where(r"text rlike '\\p{L}'").select("doc_id", *extra).collect()))
    assert sorted(map(str, clean.select("doc_id", *extra).collect())) == before
    text = clean.where("doc_id = 50").first()
    assert "example.org" not in text.text and text.n_chars == len(text.text)
