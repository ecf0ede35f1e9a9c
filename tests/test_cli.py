"""The command line lists every job with its description."""

from shelfwise.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in out}
    assert names == set(available_jobs())
    assert {"branch_performance", "stream_loan_events", "build_lending_database"} <= names
    assert all(len(line.split()) > 1 for line in out)


def test_run_writes_a_job_result(data_dir, tmp_path):
    import os
    import subprocess
    import sys

    import pyarrow.parquet as pq
    out = tmp_path / "top"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    subprocess.run([sys.executable, "-m", "shelfwise", "run", "top_categories", f"{data_dir}/sf0.001",
                    "--master", "local[2]", "--output", str(out)], check=True, cwd=root, env=env,
                   capture_output=True, timeout=600)
    table = pq.read_table(out)
    assert table.num_rows == 3 and table.column_names == ["rank", "category", "avg_price"]
    assert sorted(table.column("rank").to_pylist()) == [1, 2, 3]
