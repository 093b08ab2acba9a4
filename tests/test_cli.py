"""The command line runs a single job and the debug run against the smallest tables."""

from __future__ import annotations

from cohortlake import jobs
from cohortlake.__main__ import main
from cohortlake.plans import publish

from .conftest import as_bag, clean_release, write_tables
from .test_release_files import write_files


def test_single_job_writes_parquet(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = f"{scratch}/counts"
    assert main(["job", "count_by_variant", "--root", root, "--out", out]) == 0
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(jobs.count_by_variant(spark, root).collect())


def test_debug_run_prints_every_table(spark, data_dir, scratch, capsys):
    assert main(["debug", "--root", str(data_dir / "sf0.001"), "--report", f"{scratch}/report"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 12 and lines[0].split("\t")[0] == "age_group"
    assert spark.read.parquet(f"{scratch}/report").columns == ["entity", "attribute", "rule", "key", "value"]


def test_single_job_for_a_pinned_release(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = f"{scratch}/who"
    assert main(["job", "who", "--root", root, "--out", out, "--release", "2023-12-01"]) == 0
    expected = spark.read.parquet(f"{root}/cat_who.parquet").where("RELEASE = '2023-12-01'").count()
    assert spark.read.parquet(out).count() == expected


def test_refused_build_exits_with_its_violations(spark, scratch, capsys):
    root = write_tables(spark, f"{scratch}/raw", clean_release("2024-01-01", extra_variable_id=1 << 40))
    assert main(["build", "--root", root, "--target", f"{scratch}/published"]) == 1
    assert "violations" in capsys.readouterr().err


def test_builds_from_files_publish_or_fail(spark, tmp_path, capsys):
    target = str(tmp_path / "published")
    (tmp_path / "in").mkdir()
    folder = write_files(str(tmp_path / "in"))
    assert main(["build", "--files", "--root", folder, "--release", "r1", "--target", target]) == 0
    assert "variable\t2" in capsys.readouterr().out
    write_files(folder, cat_gender="GENDER_ID,LABEL\n1,\n")  # a required name is missing
    assert main(["build", "--files", "--root", folder, "--release", "r2", "--target", target]) == 1
    assert publish.current_manifest(spark, target)["release"] == "r1"


def test_a_release_with_heavy_losses_is_refused(spark, scratch, capsys):
    tables = clean_release("2024-01")
    for name, (_, rows) in clean_release("2024-02").items():
        tables[name][1].extend(rows[:1] if name == "cat_who" else rows)
    root = write_tables(spark, f"{scratch}/raw", tables)
    assert main(["build", "--root", root, "--target", f"{scratch}/published", "--max-loss", "10"]) == 1
    assert "cat_who;" in capsys.readouterr().err
    assert publish.current_manifest(spark, f"{scratch}/published") is None
