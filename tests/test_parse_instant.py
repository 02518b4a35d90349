"""Event-time parsing against a Python reading of the accepted ISO-8601 forms."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta, timezone

from txnwatch.functions.time import parse_instant

FORM = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?"
)


def python_instant(text: str):
    m = FORM.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                     int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def texts(n: int) -> list:
    rng = random.Random(11)
    out = ["2026-03-01", "2026-02-30T00:00:00Z", "2026-13-01T00:00:00Z", "2026-03-01T24:00:00Z", "2026",
           "2026-03-01T00:00:00.1234567Z", "2026-03-01T00:00:00+0530", " 2026-03-01T00:00:00Z", "N/A", "",
           "30/03/2026 10:15:00", "2026-03-01t00:00:00Z", "2026-03-01T00:00Z"]
    for _ in range(n):
        day = f"2026-{rng.randint(1, 12):02d}-{rng.randint(1, 31):02d}"
        if rng.random() < 0.1:
            out.append(day)
            continue
        sep = rng.choice(["T", " "])
        clock = f"{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}"
        frac = rng.choice(["", "." + str(rng.randint(0, 999999)).zfill(rng.randint(1, 6))[:6]])
        zone = rng.choice(["", "Z", f"+{rng.randint(0, 14):02d}:{rng.choice([0, 30, 45]):02d}",
                           f"-{rng.randint(0, 12):02d}:00"])
        out.append(f"{day}{sep}{clock}{frac}{zone}")
    return out


def test_parse_instant_matches_python(spark):
    values = texts(400)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.s: r.t for r in df.select("s", parse_instant("s").alias("t")).collect()}
    for v in values:
        want = python_instant(v)
        have = got[v]
        if have is not None and have.tzinfo is not None:
            have = have.astimezone(timezone.utc).replace(tzinfo=None)
        assert have == want, v
