"""Tests for the end-to-end jobs and their CLI, using small synthetic raw files."""

import json
from pathlib import Path

import pytest

from tests.support import made_up
from tests.support.made_up import to_batch_csv, line
from tillhouse.cli import main
from tillhouse.plans.bi_export import export_model
from tillhouse.quality.gate import QualityError
from tillhouse.storage.processed import ProcessedFolder


def test_export_fails_on_duplicate_dimension_key(spark, tmp_path):
    processed = ProcessedFolder(spark, str(tmp_path))
    processed.write_all(made_up.star(spark, {}))
    processed.write(
        "dim_stores", made_up.make_raw_df(spark, "dim_stores", [{"store_id": "S1"}] * 2)
    )
    with pytest.raises(QualityError, match="dim_stores"):
        export_model(processed, str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()
