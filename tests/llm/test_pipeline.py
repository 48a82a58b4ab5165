"""End-to-end corpus pipeline tests. The toxic term and the credential used here are fake."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from holdfast.llm.queries import SEQUENCE_END_ID
from holdfast.llm.shuffles import store
from holdfast.sources.tables import create_small_df, table_path
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    generate_text,
)


def warehouse(spark, warehouse_dir, documents, labels):
    make_corpus_df(spark, documents).write.parquet(
        table_path(str(warehouse_dir), "documents")
    )
    labels_df = create_small_df(spark, labels, "doc_id long, toxic int")
    labels_df.write.parquet(table_path(str(warehouse_dir), "labels"))
    return str(warehouse_dir)


def test_each_stage_processes_edge_case_documents(spark, tmp_path, tokenizer):
    labels = [(doc_id, int(doc_id >= 160)) for doc_id in range(100, 190)]
    documents = [
        (doc_id, generate_text(doc_id, 30) + " zorp" * toxic)
        for doc_id, toxic in labels
    ]
    documents += [
        (20, generate_text(20, 2000)),
        (21, generate_text(20, 2000) + " more"),
        *edge_case_documents(),
    ]
    documents += [
        (22, "log in with password=q8Zr2-Lm40xVb please"),
        (23, "Zorp, unlabelled"),
    ]
    warehouse_dir = warehouse(spark, tmp_path, documents, labels)

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df, dropped_ids = (
        spark.read.parquet(table_path(warehouse_dir, "documents")),
        [],
    )
    for _, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, warehouse_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            Counter(
                i
                for (i,) in (
                    row_multiset(docs_df, "doc_id")
                    - row_multiset(filtered_df, "doc_id")
                ).elements()
            )
        )
        docs_df = filtered_df
    assert dropped_ids == [
        Counter([23, *range(160, 190)]),
        Counter([-5, 1, 8, None, None]),
        Counter([3, 21]),
        Counter(),
    ]

    token_ids_by_doc = defaultdict(list)
    for segment in sorted(
        pack_stage(spark, docs_df, warehouse_dir).collect(),
        key=lambda segment: segment.start,
    ):
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert {(doc_id,) for doc_id in token_ids_by_doc} == set(
        row_multiset(docs_df, "doc_id")
    )
    assert token_ids_by_doc[22][-1] == SEQUENCE_END_ID
    assert (
        tokenizer.decode(token_ids_by_doc[22][:-1]) == "log in with [REDACTED] please"
    )


def test_empty_warehouse_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, warehouse(spark, tmp_path, [], [])).isEmpty()


def test_cli_partitions_output_by_length(spark, tmp_path, plain_ids):
    text = generate_text(1, 900)
    output_dir = tmp_path / "sequences"
    warehouse_dir = warehouse(spark, tmp_path, [(1, text), (2, text)], [])
    corpus_pipeline.main(["--warehouse", warehouse_dir, "--output", str(output_dir)])

    segments = spark.read.parquet(str(output_dir)).orderBy("start").collect()
    ids = np.frombuffer(b"".join(segment.ids for segment in segments), "<u4")
    assert ids.tolist() == [*plain_ids(text), SEQUENCE_END_ID]
    assert {segment.doc_id for segment in segments} == {2}
    assert {partition_dir.name for partition_dir in output_dir.glob("length=*")} == {
        f"length={len(segment.ids) // 4}" for segment in segments
    }


@pytest.mark.usefixtures("spark")
def test_cli_rejects_existing_output_before_reading_input(tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--warehouse", str(tmp_path / "absent"), "--output", str(tmp_path)]
        )
    assert "choose a new folder" in capsys.readouterr().err
