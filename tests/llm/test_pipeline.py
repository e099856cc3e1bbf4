"""Corpus pipeline tests. The corpus is synthetic and its toxic term is an invented word."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tapstand.sources.outputs import Output
from tests.llm.texts import generate_text
from tests.support import table, values

SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = dict.fromkeys(
    ["rejected", "toxicity", "slot", "document", "token_ids"], "own"
)


def store(spark, data_dir, documents, labels):
    df = table(spark, SCHEMA, *documents).withColumns(
        {n: lit(v) for n, v in CONFLICTING_COLUMNS.items()}
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return df


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    sources = ["big"] * 160 + ["a", "b", None] * 16
    clean = [
        (i, generate_text("ka", 60, i), "ka", source)
        for i, source in enumerate(sources)
    ]
    unknown_lang = [
        (300, generate_text("ou", 60), None, "a"),
        (301, None, "ka", "a"),
        (302, "1 2", "ka", "a"),
    ]
    toxic = [
        (i, f"{generate_text('ka', 60, i)} grobnik", "ka", "a") for i in range(400, 430)
    ]
    duplicates = [
        clean[0],
        (500, clean[1][1], None, "b"),
        (501, f"{clean[2][1]} ka", "ka", "b"),
    ]
    labels = (
        [(i, 0) for i in range(100)] + [(i, 1) for i in range(400, 420)] + [(101, None)]
    )
    documents = store(
        spark, tmp_path, clean + unknown_lang + toxic + duplicates, labels
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    output, before, removed = Output(spark, str(tmp_path / "output")), documents, {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = output.read(name)
        assert after.dtypes == documents.dtypes
        assert after.select(*CONFLICTING_COLUMNS).distinct().collect() == [
            tuple(CONFLICTING_COLUMNS.values())
        ]
        id_counts = [Counter(values(df, "doc_id", "doc_id")) for df in (before, after)]
        removed[name], before = list(id_counts[0] - id_counts[1]), after
    assert removed["language"] == [300, 301, 302]
    assert removed["toxicity"] == list(range(400, 430))
    assert removed["near_duplicates"] == [0, 500, 501]

    stream = tokens.orderBy("stream_file", "stream_row").collect()
    assert Counter(row.source for row in stream) == {
        "big": 104,
        "a": 16,
        "b": 16,
        None: 16,
    }
    assert Counter(row.source for row in stream[:80]) == {
        "big": 56,
        "a": 8,
        "b": 8,
        None: 8,
    }
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in stream
    )


@pytest.mark.parametrize(
    "documents, n_kept", [([], 0), ([(None, "words", None, None)], 1)]
)
def test_handles_empty_and_single_row_input(spark, tmp_path, documents, n_kept):
    store(spark, tmp_path, documents, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == n_kept


def test_tokenises_in_memory_documents(spark):
    row = corpus_pipeline.tokenise(
        spark, table(spark, SCHEMA, (1, None, None, None)), ""
    ).first()
    assert (row.stream_file, row.token_ids, row.round_trips) == (None, [], True)
