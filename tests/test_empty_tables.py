"""Jobs on tables with no rows: they return empty (or zero-count) results rather than failing."""

from __future__ import annotations

import pytest

from quarry.plans import dedup, tags


@pytest.fixture(scope="module")
def empty(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("pr_events", "question_pairs", "post_messages", "post_archive"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(folder / f"{name}.parquet"))
    for name in ("track_rules", "tag_probes"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_zero_counts(spark, empty):
    m = dedup.classification_metrics(spark, empty).collect()[0]
    assert (m.tp, m.fp, m.fn, m.tn, m.accuracy) == (0, 0, 0, 0, None)
    assert {r.n for r in dedup.confusion_matrix(spark, empty).collect()} == {0}
    assert dedup.jaccard_threshold_sweep(spark, empty).count() == 10
    total = tags.histogram_total_error(spark, empty).collect()[0]
    assert (total.n_buckets, total.sse) == (0, 0.0)
    quality = tags.histogram_approx_quality(spark, empty).collect()[0]
    assert (quality.n_tags, quality.exact_sse, quality.approx_sse, quality.ratio) == (0, 0.0, 0.0, None)
    probes = tags.histogram_point_error(spark, empty).collect()
    assert probes and all(r.found is False for r in probes)
