"""Test that each pipeline stage removes the content it targets and leaves the rest unchanged."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from tests.support.frames import assert_same_rows, make_df, collect_rows
from wakeline.plans.scratch import spool

# All test data is synthetic, including the toxic terms.
TOXIC_DOCS = [(n, f"{random_text(n, 40)} zorp blag", "a") for n in range(100, 140)]
CLEAN_DOCS = [(n, random_text(n, 40), "a") for n in range(100)]
BOILERPLATE_DOCS = [
    (n, f"menu\n{random_text(n, 40)}", f"site {n}") for n in range(200, 205)
]
NEAR_DUPLICATE_DOCS = [
    (n, f"{random_text('copy', 100)} {n}", "a") for n in range(300, 303)
]
CONTAMINATED_DOCS = [
    (400, f"{random_text(400, 40)} {random_text('question', 20)}", "a")
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "documents": make_documents_df(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + BOILERPLATE_DOCS
            + NEAR_DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + edge_case_rows(),
        ),
        "labels": make_df(spark, "doc_id bigint, toxic bigint", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, random_text("question", 20))]
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def kept_by_stage():
    stripped_docs = [
        (n, text.removeprefix("menu\n"), source) for n, text, source in BOILERPLATE_DOCS
    ]
    unique_edge_cases = [
        *dict.fromkeys(row for row in edge_case_rows() if row[0] != 9005)
    ]
    return [
        CLEAN_DOCS
        + BOILERPLATE_DOCS
        + NEAR_DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + edge_case_rows(),
        CLEAN_DOCS
        + stripped_docs
        + NEAR_DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + edge_case_rows(),
        CLEAN_DOCS
        + stripped_docs
        + NEAR_DUPLICATE_DOCS[:1]
        + CONTAMINATED_DOCS
        + unique_edge_cases,
        CLEAN_DOCS + stripped_docs + NEAR_DUPLICATE_DOCS[:1] + unique_edge_cases,
    ]


def test_each_stage_returns_expected_rows_and_preserves_schema(
    spark, folder, kept_by_stage
):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, kept_by_stage):
        docs = spool(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(docs, make_documents_df(spark, expected))


def test_end_to_end_run_packs_exactly_the_retained_documents(
    spark, folder, kept_by_stage
):
    first_chunks_df = corpus_pipeline.run(spark, folder).filter(col("start") == 0)
    assert_same_rows(
        first_chunks_df.select("doc_id"), [row[:1] for row in kept_by_stage[-1]]
    )


def test_keeps_one_intact_copy_of_cross_site_duplicates(spark, folder):
    text = f"{random_text('story', 40)}\n{random_text('ending', 40)}"
    docs = make_documents_df(spark, [(n, text, f"site {n}") for n in range(8)])
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs = spool(stage(spark, docs, folder))
    assert_same_rows(docs.select("doc_id", "text"), [(0, text)])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, folder, stage):
    assert not collect_rows(stage(spark, make_documents_df(spark, []), folder))
