"""The command line runs the jobs with input and output locations as arguments."""

import os

from loglens.__main__ import main


def test_cli_jobs(spark, data_root, scratch, capsys):
    base = os.path.join(data_root, "sf0.001")
    t = {f: os.path.join(base, f"{f}_lines.parquet") for f in ("auth", "firewall", "web")}
    out = os.path.join(scratch, "results")
    assert main(["full", t["auth"], t["firewall"], t["web"], out]) == 0
    assert sorted(os.listdir(out))[:3] == ["attacks_by_hour", "brute_force_ips", "port_scanners"]
    assert main(["report", out]) == 0
    assert main(["inspect", t["auth"], t["firewall"], t["web"], "-n", "500"]) == 0
    assert main(["manifest", t["auth"], t["firewall"], t["web"], os.path.join(scratch, "manifest")]) == 0
    messages = os.path.join(base, "log_messages.parquet")
    assert main(["monitor", "--files", messages, os.path.join(scratch, "mon"), os.path.join(scratch, "ck")]) == 0
    printed = capsys.readouterr().out
    assert '"family": "auth"' in printed and '"board": "brute_force_ips"' in printed and '"total":' in printed
    assert main(["auth", t["auth"], os.path.join(scratch, "auth"), "--preview", "3"]) == 0
    assert capsys.readouterr().out.count('"username"') == 3
