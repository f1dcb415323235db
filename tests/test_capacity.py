"""Channels a station needs, compared with a replay for every number of channels."""

import random

import pandas as pd
import pytest

from eventflow.plans import capacity
from tests.compare import duck

DAY = 86_400_000


def turned_away(calls: list[tuple[int, int]], channels: int) -> int:
    busy, lost = [], 0
    for start, seconds in calls:
        busy = [end for end in busy if end > start]
        if len(busy) < channels:
            busy.append(start + seconds * 1000)
        else:
            lost += 1
    return lost


@pytest.mark.parametrize("seed", range(5))
def test_one_pass_answers_for_every_number_of_channels(seed):
    draw = random.Random(seed)
    calls = sorted((draw.randrange(200) * 1000, draw.randrange(1, 60)) for _ in range(400))
    frames = (pd.DataFrame(calls[i:i + 37], columns=["call_time", "duration"]) for i in range(0, 400, 37))
    taken = capacity.calls_by_channel(frames)
    assert turned_away(calls, len(taken)) == 0 < turned_away(calls, len(taken) - 1)
    assert [400 - sum(taken[:c]) for c in range(1, len(taken) + 1)] == [turned_away(calls, c) for c in range(1, len(taken) + 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_station_channels_needed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    windows: dict[tuple, list] = {}
    for sid, at, seconds in duck(data_dir).execute(
            "SELECT sid, call_time, duration FROM call_logs WHERE call_type = 'success' AND duration BETWEEN 1 AND 86400 "
            "GROUP BY sid, call_out, call_in, call_type, call_time, duration ORDER BY call_time, min(seq)").fetchall():
        windows.setdefault((sid, at // DAY), []).append((at, seconds))
    want = set()
    for (sid, day), calls in windows.items():
        channels = next(c for c in range(1, len(calls) + 1) if turned_away(calls, c) * 50 <= len(calls))
        want.add((sid, day * DAY // 1000, len(calls), channels, turned_away(calls, channels)))
    rows = capacity.station_channels_needed(spark, data_dir).selectExpr("sid", "unix_seconds(day)", "calls", "channels", "turned_away").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
