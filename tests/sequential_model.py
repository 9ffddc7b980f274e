"""A Spark-free model of the book replay, used only as a test oracle.

It works order by order, then level by level, and only then looks at single events: the
life of each order gives its volume changes, the changes of each price level give the
level's volume over time, and the book at an event is looked up in those histories.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections import Counter, defaultdict

LIFECYCLE = {"ORDER_SUBMITTED", "ORDER_CANCELLED", "ORDER_EXECUTED"}


def usable_price(text):
    """The price as a number, or None where no order can rest at it."""
    try:
        price = float(text)
    except (TypeError, ValueError):
        return None
    return price if 0 < price < math.inf else None


def is_valid(event):
    return event["event_type"] != "ORDER_SUBMITTED" or (
        usable_price(event["limit_price"]) is not None and (event["quantity"] or 0) > 0)


def order_changes(history, stats):
    """(position, side, price, change) for the events of one order id, in time order."""
    left, where = 0, None
    for position, event in history:
        size = event["quantity"] or 0
        if event["event_type"] == "ORDER_SUBMITTED":
            stats["reused_ids"] += left > 0
            left, where = size, ("BID" if "BID" in (event["side"] or "") else "ASK", usable_price(event["limit_price"]))
            yield position, *where, size
        elif left == 0:
            stats["idle_removals"] += 1
        else:
            taken = size if size > 0 else left
            stats["over_removals"] += taken > left
            left = max(left - taken, 0)
            yield position, *where, -taken


def level_histories(changes, stats):
    """For each (side, price): positions of its changes and the volume after each."""
    histories = defaultdict(lambda: ([], []))
    for position, side, price, change in sorted(changes):
        positions, volumes = histories[side, price]
        after = (volumes[-1] if volumes else 0) + change
        stats["floored"] += after < 0
        positions.append(position)
        volumes.append(max(after, 0))
    return histories


def book_at(position, histories, depth):
    """Columns of the best levels after the event at ``position``."""
    row, best = {}, {}
    for side, name, pick in (("BID", "bid", heapq.nlargest), ("ASK", "ask", heapq.nsmallest)):
        live = []
        for (of_side, price), (positions, volumes) in histories.items():
            changes = bisect_right(positions, position)
            if of_side == side and changes and volumes[changes - 1]:
                live.append((price, volumes[changes - 1]))
        levels = pick(depth, live) + [(0.0, 0)] * depth
        best[name] = levels[0][0]
        for i, (price, volume) in enumerate(levels[:depth], 1):
            row |= {f"{name}_px_{i}": price, f"{name}_qty_{i}": volume}
    return row | {"mid_price": sum(best.values()) / 2 if all(best.values()) else 0.0}


def replay_series(rows, depth=5):
    """Top-of-book rows (one-sided ones included), volume changes, level volumes and
    counts of one series, from its log rows as dicts."""
    distinct = {r["seq"]: r for r in rows if r["event_type"] in LIFECYCLE and r["order_id"] is not None}
    ordered = sorted(distinct.values(), key=lambda r: (r["event_time"], r["seq"]))
    valid = [event for event in ordered if is_valid(event)]
    stats = Counter(events=len(ordered), invalid_submissions=len(ordered) - len(valid), reused_ids=0, idle_removals=0,
                    over_removals=0, floored=0)
    by_order = defaultdict(list)
    for position, event in enumerate(valid):
        by_order[event["order_id"]].append((position, event))
    changes = [change for history in by_order.values() for change in order_changes(history, stats)]
    histories = level_histories(changes, stats)
    tops = [{"seq": event["seq"], "timestamp": event["event_time"], **book_at(position, histories, depth)}
            for position, event in enumerate(valid)]
    deltas = {(valid[position]["seq"], side, price, change) for position, side, price, change in changes}
    levels = {(valid[position]["seq"], side, price, volume) for (side, price), history in histories.items()
              for position, volume in zip(*history)}
    return tops, deltas, levels, stats


def replay_log(rows, depth=5):
    """``replay_series`` of every (symbol, day_id) in a list of log dicts."""
    series = defaultdict(list)
    for row in rows:
        series[row["symbol"], row["day_id"]].append(row)
    return {key: replay_series(own, depth) for key, own in series.items()}
