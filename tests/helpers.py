from collections import Counter

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, list):  # lists are bags
        return tuple(sorted((norm(x) for x in v), key=repr))
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows):
    return Counter(norm(r) for r in rows)


def write_text(path, lines):
    """Write lines as a text file with '\\n' endings."""
    with open(path, "w", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")
    return path


# The golden feeds: duplicated, missing, unused, empty and case-different keys.
GOLDEN_ADS = ["a1,c1,pubA", "a2,c2,pubB", "a2,c3,pubC", "a9,c9,pubZ", ",c0,pubE"]
GOLDEN_USERS = ["u1,iOS,02139", "u2,Android,10001", "u2,Linux,10002", "u9,Windows,99999"]
GOLDEN_IMPRESSIONS = [
    "a1,u1,k1,t1",
    "a1,u1,k1,t1",
    "a2,u2,k2,t2",
    "a3,u1,k3,t3",
    "a1,u3,k4,t4",
    ",u1,k5,t5",
    "A1,u1,k6,t6",
    "a1,u1,,t7,extra",
]
GOLDEN_WAREHOUSE_LINES = [
    "u1%a1%k1%t1%c1%pubA%iOS%02139",
    "u1%a1%k1%t1%c1%pubA%iOS%02139",
    "u2%a2%k2%t2%c2%pubB%Android%10001",
    "u2%a2%k2%t2%c2%pubB%Linux%10002",
    "u2%a2%k2%t2%c3%pubC%Android%10001",
    "u2%a2%k2%t2%c3%pubC%Linux%10002",
    "u1%%k5%t5%c0%pubE%iOS%02139",
    "u1%a1%%t7%c1%pubA%iOS%02139",
]


def golden_folder(root, ads=None, users=None, impressions=None):
    """A dated folder holding the three feed files."""
    import os

    from adwarehouse.plans.day import FEED_FILES

    folder = os.path.join(root, "20260302")
    os.makedirs(folder, exist_ok=True)
    write_text(os.path.join(folder, FEED_FILES["ads"]), GOLDEN_ADS if ads is None else ads)
    write_text(os.path.join(folder, FEED_FILES["users"]), GOLDEN_USERS if users is None else users)
    write_text(
        os.path.join(folder, FEED_FILES["impressions"]), GOLDEN_IMPRESSIONS if impressions is None else impressions
    )
    return folder
