"""Test the corpus pipeline stages in sequence. The credential and corrupted text are synthetic."""

from functools import partial

import pytest
from pyspark import TaskContext

import corpus_pipeline
from staymart.llm.jaccard import drop_near_duplicates
from staymart.scratch import materialize_and_clean_up
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import create_df

ITEM = generate_text(900, 30)
SECRET = "0f1e2d3c4b5a69788796"
INJECTED_DOCUMENTS = [
    (200, generate_text(1).replace(" ", "$$ ")),
    (201, generate_text(2)),
    (202, replace_random_words(generate_text(2), 1, seed=0)),
    (203, f"{generate_text(3)} {ITEM} {generate_text(4)}"),
    (204, f'{generate_text(5)} token = "{SECRET}"'),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_df(spark, "item_id long, text string", [(0, ITEM)])
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    create_documents_df(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def ids(df) -> list:
    return [doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))]


def test_each_stage_processes_previous_stage_output(spark, folder):
    stage_dfs = [
        with_conflicting_columns(
            create_documents_df(spark, [*make_edge_case_rows(), *INJECTED_DOCUMENTS])
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_and_clean_up(
                spark, partial(stage, spark, stage_dfs[-1], folder)
            )
        )
    docs_df, filtered_df, deduplicated_df, decontaminated_df, masked_df, packed_df = (
        stage_dfs
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert ids(filtered_df) == [100, 101, 101, 101, 102, 102, 201, 202, 203, 204, None]
    assert ids(deduplicated_df) == [100, 101, 102, 102, 201, 203, 204, None]
    assert ids(decontaminated_df) == [100, 101, 102, 102, 201, 204, None]
    assert (
        ids(masked_df) == ids(packed_df.filter("piece = 0")) == ids(decontaminated_df)
    )
    masked_text = INJECTED_DOCUMENTS[-1][1].replace(SECRET, "[SECRET]")
    assert collect_sorted_rows(
        masked_df.exceptAll(decontaminated_df).select("text", "n_chars")
    ) == [(masked_text, len(masked_text))]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_null_and_empty_texts(spark, folder, name):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS[:3])
    assert ids(dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)) == [0, 1, 2]


def test_empty_corpus_produces_no_chunks(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} < set(
        packed_df.columns
    )


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    docs_df = create_documents_df(spark, INJECTED_DOCUMENTS).coalesce(2)
    deduplicated_df = drop_near_duplicates(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    )
    assert ids(deduplicated_df) == [200, 201, 203, 204]
