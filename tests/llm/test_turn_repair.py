"""Repairs of made-up conversations against a search over all edit sequences."""

import hashlib
import random
import re
from functools import cache

from kestrel.llm import turn_repair
from kestrel.llm.turn_repair import repair_report, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute(rows):
    """Every edit sequence with at most three inserts in a row: the cheapest, then the first in ASCII order."""
    found = faults(rows)

    @cache
    def best(k, roles):
        # Only the last message and whether a system message may still come matter for what follows.
        options = []
        if k == len(rows):
            if SOUND.fullmatch(roles):
                options.append((0, "", ()))
        else:
            (role, text), fault = rows[k], found[k]
            options += [(c + 2, "D" + e, o) for c, e, o in best(k + 1, roles)]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options += [(c + extra, "K" + e, ((role, text), *o)) for c, e, o in best(k + 1, roles + role[:1])]
                for new in ("user", "assistant"):
                    options += [(c + extra + 1, "R" + e, ((new, text), *o)) for c, e, o in best(k + 1, roles + new[0])]
        if len(roles) < 2 * len(rows) + 3 and any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua")):
            for new in ("user", "assistant"):
                if any(SOUND.fullmatch(roles + new[0] + end) for end in ("", "a")):
                    options += [(c + 5, "I" + e, ((new, ""), *o)) for c, e, o in best(k, roles + new[0])]
        return [min(options)] if options else []

    return best(0, "")[0]


def test_edits_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PILE_CHARS", 250)  # long ones pass through the file
    random.seed(4)
    # Invented, deliberately damaged turns.
    rows = [(c, t, random.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), random.choice(["Hi.", "Yes!", "Why?", "cut off", " \t", "", None, f"No {t}. "]))
            for c in range(150) for t in range(random.randrange(0, 6))]
    turns = spark.createDataFrame([(*r, "x") for r in rows] + [(900, None, "user", "First.", "x"), (900, 2, "user", "Last.", "x")], "conv_id long, turn long, role string, text string, edit string")
    known = turns.select("conv_id").union(spark.range(140, 152).toDF("conv_id"))
    got = {r.conv_id: r for r in repair_report(turns, known).collect()}
    assert set(got) >= set(range(140, 152)) and got[900].audit == "KR" and got[900].gaps == 0
    for c in range(150):
        mine = tuple((r[2] or " ", " " if r[3] is None else r[3]) for r in rows if r[0] == c)
        if not mine and c not in got:
            continue
        cost, audit, out = brute(mine)
        found = faults(mine)
        assert (got[c].cost, got[c].audit) == (cost, audit), mine
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [got[c][name] for name in ("blank", "duplicate", "truncated")] == [found.count(name) for name in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))


def test_one_long_conversation_keeps_its_order(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PILE_CHARS", 100_000)
    turns = spark.range(30_000).selectExpr("1L conv_id", "id * 2 turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text")
    out = repaired_turns(turns).collect()
    assert [r.turn for r in out] == list(range(0, 60_000, 2)) and {r.edit for r in out} == {"K"}
    assert repair_report(turns, turns).first().gaps == 29_999
    assert repaired_turns(turns.limit(0)).count() == 0 and repair_report(turns.limit(0), turns.limit(0)).count() == 0
