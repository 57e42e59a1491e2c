import os

from chainlens.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("vendor_risk_summary_job", "order_risk_flag_job", "monthly_demand_stream_report",
                 "pick_list_job", "top_risk_sellers_report"):
        assert name in found


def test_list_and_run(spark, data_root, scratch, capsys):
    assert main(["list"]) == 0
    assert "vendor_risk_summary_job" in capsys.readouterr().out
    report = os.path.join(scratch, "top")
    assert main(["run", "top_risk_sellers_report", f"{data_root}/sf0.001", "--report", report]) == 0
    assert spark.read.option("header", True).csv(report).count() == 10
    out = os.path.join(scratch, "run")
    assert main(["run", "vendor_lead_time_job", f"{data_root}/sf0.001", "--out", out, "--show", "3"]) == 0
    assert os.path.exists(os.path.join(out, "vendor_lead_time", "_SUCCESS"))
