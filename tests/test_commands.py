"""Every documented command runs in a process of its own."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from concurrent.futures import ThreadPoolExecutor


def test_commands_run(data_root):
    source, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="commands-")
    staging, changes, exports = (f"{source}/booking_{n}.parquet" for n in ("staging", "changes", "exports"))
    landing = {}
    for name, path in (("changes", changes), ("exports", exports)):
        landing[name] = os.path.join(out, f"{name}-landing")
        os.mkdir(landing[name])
        os.symlink(path, os.path.join(landing[name], "part-0.parquet"))
    secret = os.path.join(out, "secret")
    with open(secret, "w") as f:
        f.write("made up for this test")
    commands = [
        f"clean-bookings --staging {staging} --out {out}/bookings",
        f"write-layout --bookings {out}/bookings --out {out}/layout",
        f"land-exports --exports {exports} --out {out}/staging --quarantine {out}/rejected",
        f"apply-changes --bookings {out}/bookings --changes {changes} --out {out}/merged --unknown {out}/unknown",
        f"validate-changes --changes {changes} --staging {staging} --report {out}/report --quarantine {out}/quarantine",
        f"refresh-dashboard --staging {staging} --out {out}/dashboard",
        f"load-exports --landing {landing['exports']} --out {out}/loaded --quarantine {out}/refused --progress {out}/p1",
        f"nightly-refresh --staging {staging} --exports {exports} --changes {changes} --out {out}/nightly",
        f"write-history --changes {changes} --out {out}/history",
        f"share-bookings --bookings {out}/bookings --out {out}/shared --secret-file {secret}",
        f"compare-routes --layout {out}/layout --out {out}/routes --before 2023-07-01 2023-12-31 --after 2024-07-01 2024-12-31",
        f"write-reports --layout {out}/layout --out {out}/reports",
        f"standardise-bookings --bookings {out}/bookings --out {out}/standardised",
        f"quarantine-dates --staging {staging} --quarantine {out}/unreadable-dates",
        f"store-changes --feed {landing['changes']} --out {out}/changes --progress {out}/p2",
    ]
    def run(command: str) -> None:
        done = subprocess.run([sys.executable, "-m", "faretrail.plans.jobs", *command.split()], capture_output=True, text=True, timeout=200)
        assert done.returncode == 0, f"{command}: {done.stderr[-2000:]}"

    # The first two commands write what others read; those then run side by side.
    for command in commands[:2]:
        run(command)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run, commands[2:]))
