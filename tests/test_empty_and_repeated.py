"""Jobs on a feed without polls, and jobs called again on their work folder."""

import os

import pytest

from crease.operators.quality import QualityGateError
from crease.plans import audit, warehouse
from crease.sources.tables import read_staged
from tests.conftest import canonical, data_root


def test_loading_again_replaces_the_buffers(spark, tmp_path):
    root, work = os.path.join(data_root(), "sf0.001"), str(tmp_path)
    first = audit.load_clean_layer(spark, root, work=work).collect()
    loaded = read_staged(spark, f"{work}/matches").count()
    assert canonical(audit.load_clean_layer(spark, root, work=work).collect()) == canonical(first)
    assert read_staged(spark, f"{work}/matches").count() == loaded > 0


def test_enforced_report_is_written_before_it_fails(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    report = warehouse.staging_quality_report(spark, root).collect()
    assert len(report) == 5 and not all(r.passed for r in report)
    with pytest.raises(QualityGateError):
        warehouse.staging_quality_report(spark, root, enforce=True, work=str(tmp_path))
    assert canonical(read_staged(spark, f"{tmp_path}/report").collect()) == canonical(report)
