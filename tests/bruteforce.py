"""Row-by-row Python restatement of message classification, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

WIRE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?$")
FIELDS = ["event_id", "device_id", "event_time", "replay_sent_at", "temperature_c", "door_open",
          "battery_pct", "location_lat", "location_lon"]


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = WIRE.match(text)
    if not m:
        return None
    date, clock, frac, zone = m.groups()
    try:
        base = dt.datetime.strptime(date + " " + (clock or "00:00:00"), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    base = base.replace(microsecond=int((frac or "")[:6].ljust(6, "0")))
    offset = 0
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    return base - dt.timedelta(seconds=offset)


def classify(raw):
    """(invalid_reason, event_ts, fields) of one payload text."""
    fields = dict.fromkeys(FIELDS)
    corrupt = False
    if raw is not None and raw.strip(" \t\r\n") != "":
        try:
            obj = json.loads(raw)
        except ValueError:
            obj, corrupt = None, True
        if not corrupt and not isinstance(obj, dict):
            corrupt = True
        for key in FIELDS if not corrupt else []:
            v = obj.get(key)
            if v is None:
                continue
            number = isinstance(v, (int, float)) and not isinstance(v, bool)
            if key in ("event_id", "device_id", "event_time", "replay_sent_at"):
                fields[key] = v if isinstance(v, str) else json.dumps(v)
            elif key in ("temperature_c", "location_lat", "location_lon"):
                corrupt |= not number
                fields[key] = float(v) if number else None
            elif key == "door_open":
                corrupt |= not isinstance(v, bool)
                fields[key] = v if isinstance(v, bool) else None
            else:
                ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** 31 <= v < 2 ** 31
                corrupt |= not ok
                fields[key] = v if ok else None
    ts = parse_ts(fields["event_time"])
    t, b = fields["temperature_c"], fields["battery_pct"]

    def blank(x):
        return x is None or x.strip(" ") == ""

    if corrupt:
        reason = "corrupt_json"
    elif blank(fields["event_id"]):
        reason = "missing_event_id"
    elif blank(fields["device_id"]):
        reason = "missing_device_id"
    elif ts is None:
        reason = "invalid_event_time"
    elif t is None:
        reason = "missing_temperature_c"
    elif math.isnan(t) or t < -20 or t > 30:
        reason = "temperature_c_out_of_range"
    elif fields["door_open"] is None:
        reason = "missing_door_open"
    elif b is None:
        reason = "missing_battery_pct"
    elif b < 0 or b > 100:
        reason = "battery_pct_out_of_range"
    else:
        reason = None
    return reason, ts, fields
