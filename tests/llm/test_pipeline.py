"""The stages of the corpus pipeline on small made-up documents with odd ids, columns and texts."""

import corpus_pipeline
import numpy as np
import pytest

from khohang.llm import near_duplicates
from khohang.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, `a.b` string, key string"


def _prose(seed, n=150):
    draw = np.random.default_rng(seed)
    words = "the a river house green walks over under small light paper song winter morning she he they old new bread garden".split()
    return " ".join(draw.choice(words) + (f" {draw.choice(words)}." if draw.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    ensure_checkpoint_dir(spark)
    rows = [(5, _prose(1)), (9, _prose(1)), (5, _prose(2)), (7, _prose(3)), (7, _prose(3)), (8, _prose(3) + " more"), (None, _prose(4)), (None, _prose(5)), (1, None), (2, ""), (3, "short")]
    return spark.createDataFrame([(i, t, "en", "x", "k") for i, t in rows], SCHEMA)


def test_duplicates_are_dropped_by_id_and_text(spark, docs):
    once = corpus_pipeline.keep_one_of_equal_texts(spark, docs, "")
    assert once.columns == docs.columns
    assert sorted(r.text for r in once.where("length(text) > 9").collect()) == sorted([*map(_prose, range(1, 6)), _prose(3) + " more"])
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, once, "").where("length(text) > 9").collect()
    assert len(left) == 5 and {_prose(k) for k in (1, 2, 4, 5)} < {r.text for r in left}


def test_all_stages_run_on_odd_and_on_empty_tables(spark, docs, tmp_path):
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, table, "").write.parquet(str(tmp_path / f"{name}{k}"))
            table = spark.read.parquet(str(tmp_path / f"{name}{k}"))
        assert table.isEmpty() == (name == "empty")


def test_bands_follow_the_threshold():
    assert near_duplicates.band_shape(85) == (32, 6)
    for percent in (50, 80, 90, 100):
        bands, rows = near_duplicates.band_shape(percent)
        assert (1 - (min(percent, 99) / 100) ** rows) ** bands <= near_duplicates.MISSED
