"""Tests for table storage, text files and the shared folder."""

import csv
from types import SimpleNamespace

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tillhouse.schemas import LONG, TEXT, table
from tillhouse.storage.folders import (
    CHECKPOINT_SETTING,
    exists,
    read_text_file,
    get_shared_folder,
    temporary_folder,
    write_text_atomic,
)
from tillhouse.storage.increments import BatchLog, ChangeLog
from tillhouse.storage.journal import RunJournal
from tillhouse.storage.tables import literal_table, read_csv, write_csv

NOTES_SCHEMA = table(key=LONG, text=TEXT)


def test_csv_round_trips_edge_case_strings_in_spark_and_python(spark, tmp_path):
    rows = list(enumerate([*made_up.EDGE_CASE_STRINGS, "lone\rreturn", "\ttab", None]))
    write_csv(literal_table(spark, rows, NOTES_SCHEMA), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA), rows)
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as part_file:
        assert [row["text"] for row in csv.DictReader(part_file)] == [
            text or "" for _, text in rows
        ]


def test_replayed_batch_overwrites_only_its_own_rows(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), NOTES_SCHEMA)
    assert log.read().isEmpty()
    for batch_id, text in [(0, "a"), (1, "b"), (1, "c")]:
        log.write(literal_table(spark, [(batch_id, text)], NOTES_SCHEMA), batch_id)
    assert log.finished_batches() == 2
    assert_same_rows(log.read(), [(0, "a"), (1, "c")])
    assert_same_rows(log.read(before=1), [(0, "a")])


def test_change_log_applies_inserts_updates_deletes_and_reinserts(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    snapshots = [
        [(1, "a"), (2, "b"), (None, "c")],
        [(1, "a"), (None, "d")],
        [(2, "b"), (None, "c")],
    ]
    for batch_id, rows in enumerate(snapshots):
        previous = log.read_part(lambda df: df, before=batch_id)
        log.replace(previous, literal_table(spark, rows, NOTES_SCHEMA), batch_id)
        assert_same_rows(log.read(), rows)


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    write_text_atomic(spark, f"{tmp_path}/note", "première")
    with pytest.raises(FileExistsError):
        write_text_atomic(spark, f"{tmp_path}/note", "second")
    assert read_text_file(spark, f"{tmp_path}/note") == "première"


def test_journal_reruns_only_incomplete_stages(spark, tmp_path):
    journal = RunJournal(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError):
        journal.once("count", lambda: 1 / 0)
    assert journal.once("count", lambda: {"rows": 1}) == {"rows": 1}
    assert journal.once("count", lambda: {"rows": 2}) == {"rows": 1}


def test_shared_folder_uses_configured_path_or_defaults_to_warehouse(spark, tmp_path):
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    settings = {"spark.sql.warehouse.dir": f"{tmp_path}/tables"}
    session = SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert get_shared_folder(session).startswith(f"file:{tmp_path}/tables/tillhouse-")
    settings[CHECKPOINT_SETTING] = f"{tmp_path}/shared"
    assert get_shared_folder(session) == f"file:{tmp_path}/shared"


def test_temporary_folder_is_deleted_on_failure(spark):
    with pytest.raises(InterruptedError), temporary_folder(spark, "test") as folder:
        write_text_atomic(spark, f"{folder}/note", "text")
        raise InterruptedError
    assert not exists(spark, folder)
