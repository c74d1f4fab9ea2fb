"""End-to-end tests for the five-stage corpus pipeline. The toxic text is synthetic."""

from collections import Counter

import corpus_pipeline
from gatehold.llm.corpus import scratch_tables
from tests.llm.corpora import (
    Doc,
    count_docs,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tests.support.failures import simulate_shuffle_loss


def write_corpus(spark, corpus_dir, docs):
    make_documents_df(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")
    make_labels_df(spark, [], "toxic").write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, awkward):
    clean_docs = [
        Doc(n, generate_text(n, 100), "en", f"source{n % 4}") for n in range(100, 160)
    ]
    injected_docs = [
        Doc(200, f"{generate_text(200, 100)} you stup1d mor0n, you sсum"),
        Doc(201, clean_docs[0].text),
        Doc(202, f"{clean_docs[1].text} and more"),
    ]
    docs = awkward + clean_docs + injected_docs
    corpus_dir = write_corpus(spark, tmp_path, docs)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    snapshots = [Counter(docs)]
    with scratch_tables(spark, "test") as materialize:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result_df = stage(spark, docs_df, corpus_dir)
            snapshots.append(count_docs(result_df))
            simulate_shuffle_loss(spark)
            assert count_docs(result_df) == snapshots[-1]
            docs_df = materialize(result_df)
        pieces = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir).collect()

    def count_dropped_ids(stage):
        return Counter(
            doc.doc_id for doc in (snapshots[stage] - snapshots[stage + 1]).elements()
        )

    assert count_dropped_ids(0) == {200: 1}
    assert count_dropped_ids(1) == {1: 1, 7: 2, None: 2, 100: 1}
    assert count_dropped_ids(2) == {5: 1, 202: 1}
    assert (
        snapshots[4].keys() <= snapshots[3].keys() and max(snapshots[4].values()) == 2
    )
    packed_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_counts == Counter(doc.doc_id for doc in snapshots[4].elements())


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
