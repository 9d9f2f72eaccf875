"""Reference implementation of single-conversation repair, following its definition directly."""

import itertools
import re

WELL_FORMED = re.compile("(s?(ua)+)?")
_VALID_PREFIX = re.compile("s?(ua)*u?")


def find_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each (role, text) turn, or None if it has none."""
    violations, seen = [], set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def repair_turns(
    turns: list[tuple[str, str]], exhaustive: bool = False
) -> tuple[int, str, tuple]:
    """Return the minimum-cost edit script as (cost, audit, repaired turns). Unless `exhaustive`,
    prune partial scripts to the cheapest one for each last role."""

    def encode_roles(script: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in script[2])

    def prune(scripts: list[tuple]) -> list[tuple]:
        scripts = sorted(
            (s for s in scripts if _VALID_PREFIX.fullmatch(encode_roles(s))),
            reverse=True,
        )
        return (
            scripts
            if exhaustive
            else list({encode_roles(s)[-1:]: s for s in scripts}.values())
        )

    def with_insertions(scripts: list[tuple]) -> list[tuple]:
        return [
            (
                cost + 3 * n,
                audit + "I" * n,
                (*repaired, *((role, "") for role in roles)),
            )
            for cost, audit, repaired in scripts
            for n in range(3)
            for roles in itertools.permutations(("user", "assistant"), n)
        ]

    scripts = [(0, "", ())]
    for (role, text), violation in zip(turns, find_violations(turns)):
        penalty, edits = 3 * (violation == "truncated"), [(4, "D", ())]
        if violation not in ("blank", "duplicate"):
            edits.append((penalty, "K", ((role, text),)))
            edits += [
                (penalty + 3, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        extensions = itertools.product(with_insertions(scripts), edits)
        scripts = prune(
            [tuple(a + b for a, b in zip(*extension)) for extension in extensions]
        )
    return min(
        s for s in with_insertions(scripts) if WELL_FORMED.fullmatch(encode_roles(s))
    )


def build_repair_report(rows: list[tuple[int | None, str, str]]) -> tuple[tuple, tuple]:
    """Return the repair report and repaired turns for (turn number, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {row[0] for row in rows} - {None}
    turns = [row[1:] for row in rows]
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    counts = [
        find_violations(turns).count(violation)
        for violation in ("blank", "duplicate", "truncated")
    ]
    transitions = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
    cost, audit, repaired = repair_turns(turns)
    return (
        n_missing,
        *counts,
        sum(t not in ("su", "ua", "au") for t in transitions),
        cost,
        audit,
    ), repaired
