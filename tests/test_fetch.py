from pyspark.sql import functions as F

from instep.plans.fetch import fetch_extracts
from tests.support import (
    CONTROL_SCHEMA,
    evaluate,
    make_df,
    collect_rows,
    write_files,
    zipped,
)

# This encryption key and the corrupt packages below are synthetic test data.
KEY = b"0123456789abcdef"


def test_fetches_packages_of_active_schedules_once(spark, store, tmp_path):
    def publish_package(path, content, key=KEY):
        [encrypted] = evaluate(
            spark, F.aes_encrypt("x", F.lit(key)), "binary", [content]
        )
        write_files(remote_dir, {path: encrypted})

    remote_dir = tmp_path / "remote"
    landing_dir = tmp_path / "landing"
    schedules = [
        {"schedule_id": "on", "is_active": True},
        {"schedule_id": "off", "is_active": None},
    ]
    control_df = make_df(
        spark, CONTROL_SCHEMA, [{"batch_name": "B", "schedules": schedules}]
    )
    publish_package(
        "on/1/good", zipped({"a.csv": "ü,\r\n", "../../b.csv": "b", "folder/": ""})
    )
    publish_package("on/1/cut", zipped({"c.csv": "c"})[:-30])
    publish_package("on/2/wrong key", zipped({"a.csv": "d"}), key=KEY[::-1])
    publish_package("off/1/ignored", zipped({"e.csv": "e"}))
    fetch_extracts(store, control_df, str(remote_dir), str(landing_dir), KEY)
    publish_package("on/2/wrong key", zipped({"a.csv": "d"}))
    fetch_log = fetch_extracts(
        store, control_df, str(remote_dir), str(landing_dir), KEY
    )

    landed_files = {
        str(p.relative_to(landing_dir)): p.read_bytes() for p in tmp_path.rglob("*.csv")
    }
    assert landed_files == {
        "run_id=1/a.csv": "ü,\r\n".encode(),
        "run_id=1/b.csv": b"b",
        "run_id=2/a.csv": b"d",
    }
    assert collect_rows(fetch_log.read(), "package_name", "file_name", "outcome") == [
        ("cut", None, "NOT_UNPACKED"),
        ("cut", None, "NOT_UNPACKED"),
        ("good", "a.csv", "LANDED"),
        ("good", "b.csv", "LANDED"),
        ("wrong key", None, "NOT_DECRYPTED"),
        ("wrong key", "a.csv", "LANDED"),
    ]


def test_rejects_duplicate_file_name_with_different_content(spark, store, tmp_path):
    package = zipped({"a/x.csv": "one", "b/x.csv": "two", "c/x.csv": "one"})
    [encrypted] = evaluate(spark, F.aes_encrypt("x", F.lit(KEY)), "binary", [package])
    write_files(tmp_path, {"remote/on/1/p": encrypted})
    schedules = [{"schedule_id": "on", "is_active": True}]
    control_df = make_df(spark, CONTROL_SCHEMA, [{"schedules": schedules}])
    fetch_log = fetch_extracts(
        store, control_df, str(tmp_path / "remote"), str(tmp_path / "landing"), KEY
    )
    assert collect_rows(fetch_log.read(), "outcome") == [
        ("LANDED",),
        ("LANDED",),
        ("NAME_TAKEN",),
    ]
