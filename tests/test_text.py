"""Compare parsing and spelling suggestions against pure-Python reference implementations.

All input strings are synthetic, and most are deliberately corrupted.
"""

from __future__ import annotations

import random
from itertools import product

from keywarden import Reference
from keywarden.operators.declarations import parse_declarations
from keywarden.operators.spelling import one_edit_suggestions
from tests.helpers import to_multiset, make_df

WHITESPACE = " \t\r"


def parse_name(text):
    name = text.strip(WHITESPACE)
    if not name.replace("_", "a").isalnum():
        raise ValueError(text)
    return name


def parse_tags(line):
    """Parse a line into ``(table, position, column, role, parent, target)`` tuples.

    Raise ValueError if the line is malformed.
    """
    table, body = line.split("(", 1)
    entries, trailing_text = body.rsplit(")", 1)
    parsed_tags = []
    for entry in entries.split(","):
        column, *tags = entry.split("(")
        column = parse_name(column)
        for tag in tags:
            tag_body, suffix = tag.split(")")
            trailing_text += suffix
            if tag_body == "pk":
                parsed_tags.append((column, "pk", None, None))
            elif tag_body.startswith("fk:"):
                parent, target = tag_body.removeprefix("fk:").split(".")
                parsed_tags.append(
                    (column, "fk", parse_name(parent), parse_name(target))
                )
            else:
                raise ValueError(tag)
    if trailing_text.strip(WHITESPACE):
        raise ValueError(trailing_text)
    numbered_tags = [
        (position, *tag) for position, tag in enumerate(parsed_tags, start=1)
    ]
    return [
        (parse_name(table), *tag)
        for tag in numbered_tags or [(0, None, None, None, None)]
    ]


def test_parser_matches_reference_on_fuzzed_declarations(spark):
    rng, lines, expected = random.Random(1), [], []
    for line_id in range(3000):
        line = rng.choice(
            ["t (a(pk)(fk:p.k), b, ü_1 (pk))", "pk(fk(fk:fk.pk))", "t(a,b)"]
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice([*WHITESPACE, *"(),.:\nx-", "", "(pk)"])
            line = line[:position] + inserted + line[position + rng.randrange(2) :]
        lines.append((line_id, line))
        try:
            expected += [(line_id, *tag) for tag in parse_tags(line)]
        except ValueError:
            continue
    assert 1000 < len({row[0] for row in expected}) < 2000
    parsed_df = parse_declarations(
        make_df(spark, "line_id int, line_text string", lines)
    )
    assert to_multiset(parsed_df) == to_multiset(expected)


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_suggestions_count_each_match_once(spark):
    short_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("ab😀", repeat=length)
    ]
    texts = [*short_texts, *("a" * 61 + text for text in short_texts[:121])]
    random.Random(1).shuffle(texts)
    parent_keys, orphan_keys = texts[::2], texts[1::2]
    matches_by_orphan = {
        text: [key for key in parent_keys if is_one_edit_apart(text, key)]
        for text in orphan_keys
    }
    reference = Reference(
        "k", make_df(spark, "k string", [*parent_keys, *parent_keys[:9], None]), "k"
    )
    assert to_multiset(
        one_edit_suggestions(make_df(spark, "k string", [*texts, None]), reference)
    ) == to_multiset(
        (text, 1, len(matches), min(matches, default=None))
        for text, matches in matches_by_orphan.items()
    )
