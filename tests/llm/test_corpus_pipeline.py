import corpus_pipeline
from rows import documents, odd_rows

from nightrange.sources.tables import stage


def test_runs_over_all_documents(spark, medium_dir):
    result = corpus_pipeline.run(spark, medium_dir)
    total = result.count()
    assert total > 300 and result.filter("element_at(tokens, -1) <> 2 or size(tokens) <> n_tokens").count() == 0


def test_each_stage_takes_odd_rows(spark, medium_dir):
    for rows in (odd_rows(), []):
        for name, apply in corpus_pipeline.STAGES[:-1]:
            docs = documents(spark, rows)
            assert apply(spark, docs, medium_dir).columns == docs.columns, name
            assert stage(apply(spark, docs, medium_dir), "odd").count() >= 0
        assert corpus_pipeline.STAGES[-1][1](spark, documents(spark, rows), medium_dir).count() == len(rows)
