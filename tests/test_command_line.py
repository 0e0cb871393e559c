import glob
import json
import os

import pytest

from cardlake.__main__ import main
from cardlake.schema import EXPORT_COLUMNS


def test_curate_then_metrics(spark, scratch, capsys):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    # Export rows made up for the test.
    rows = []
    for i in range(12):
        values = {c: "" for c in EXPORT_COLUMNS}
        values.update(cc_num=f"4{i % 2:015d}", trans_num=f"{i:032x}", trans_date="2026-01-03",
                      trans_time=f"{i:02d}:30:00", amt=f"{20 + i}.00", is_fraud="1" if i % 4 == 0 else "0",
                      category="grocery" if i % 3 else "travel", state="SP")
        rows.append("|".join(values[c] for c in EXPORT_COLUMNS))
    with open(os.path.join(raw, "export.csv"), "w", encoding="utf-8") as handle:
        handle.write("|".join(EXPORT_COLUMNS) + "\n" + "\n".join(rows) + "\n")
    rules = os.path.join(scratch, "rules.json")
    with open(rules, "w", encoding="utf-8") as handle:
        json.dump({"validation": {"outlier_detection": {"amt": {"method": "zscore", "threshold": 3}}}}, handle)
    out = os.path.join(scratch, "curated")
    main(["curate", "--raw", raw, "--out", out, "--rules", rules, "--all-rules", "--compression", "zstd"])
    audit = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert audit["stages"][-1][2] == 12
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "category=*"))) == [
        "category=grocery", "category=travel"]
    main(["metrics", "--curated", out])
    printed = capsys.readouterr().out
    assert "== summary" in printed and "grocery" in printed


def test_stream_command_curates_arrived_files(spark, scratch):
    from tests.helpers import export_rows

    src, out, ck = (os.path.join(scratch, n) for n in ("landing", "live", "ck"))
    # Export rows made up for the test.
    rows = [dict(cc_num="4000000000000001", trans_num=f"t{i}", trans_date="2026-01-04", trans_time="10:00:00",
                 amt="12.5", is_fraud="0", category="grocery") for i in range(3)]
    export_rows(spark, rows).coalesce(1).write.parquet(os.path.join(src, "a-0"))
    main(["stream", "--job", "curate", "--source", src, "--out", out, "--checkpoint", ck, "--once"])
    assert spark.read.parquet(out).count() == 3


def test_settings_file_and_options(spark, scratch):
    from tests.helpers import export_rows

    # Export rows made up for the test.
    rows = [dict(cc_num="4", trans_num=f"t{i}", amt="12.5", is_fraud="0", category="food", state=s) for i, s in enumerate("ab")]
    export_rows(spark, rows).write.parquet(f"{scratch}/raw")
    config = f"{scratch}/settings.json"
    with open(config, "w", encoding="utf-8") as handle:
        json.dump({"raw_data_path": f"{scratch}/raw", "raw_format": "parquet", "optimized_data_path": f"{scratch}/one", "partition_keys": ["state"]}, handle)
    main(["curate", "--settings", config])
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/one/*=*")) == ["state=a", "state=b"]
    main(["curate", "--settings", config, "--out", f"{scratch}/two", "--partition-keys", "category,state"])
    assert len(glob.glob(f"{scratch}/two/category=food/state=*")) == 2


def test_impossible_requests_are_refused(spark, scratch):
    with pytest.raises(SystemExit):
        main(["curate", "--raw", "somewhere"])
    with pytest.raises(SystemExit, match="Parquet only"):
        main(["stream", "--job", "dedup", "--source", scratch, "--out", scratch, "--checkpoint", scratch, "--format", "csv"])
