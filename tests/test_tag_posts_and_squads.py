"""Posts that match a tag and the best squad of a season, against plain loops."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linetally.plans import tag_posts
from tests.plain import comments, landed, tags


def plain_search(tag_names, posts, k=10):
    """(tag, rank, post, score) by scoring every post for every tag."""
    posts = {post: counts for post, counts in posts.items() if counts}
    held = Counter(word for counts in posts.values() for word in counts)
    length = {post: sum(counts.values()) for post, counts in posts.items()}
    mean = sum(length.values()) / max(len(posts), 1)
    found = []
    for tag in tag_names:
        own = {word for word in re.split(r"[\x00-\x20]+", tag) if word in held}
        scores = []
        for post, counts in posts.items():
            parts = sorted(math.log(1 + (len(posts) - held[word] + 0.5) / (held[word] + 0.5)) * 2.2 * counts[word]
                           / (counts[word] + 1.2 * (0.25 + 0.75 * length[post] / mean)) for word in own if word in counts)
            if parts:
                scores.append((-sum(parts), post.encode(), post))
        found += [(tag, rank, post, -score) for rank, (score, _, post) in enumerate(sorted(scores)[:k], 1)]
    return found


def assert_same_posts(found, expected):
    found = {(row["tag"], row["rank"]): row for row in found.collect()}
    assert set(found) == {row[:2] for row in expected}
    at = {row[:2]: row for row in expected}
    for tag, rank, post, score in expected:
        row = found[tag, rank]
        assert row["score"] == pytest.approx(score, rel=1e-12)
        # Scores apart by less than rounding may change places.
        near = [at.get((tag, rank + i), (0, 0, "", 0))[3] for i in (-1, 1)]
        assert row["post_id"] == post or any(other == pytest.approx(score, rel=1e-12) for other in near)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_posts_on_tables(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    posts = defaultdict(Counter)
    for row in comments(landed(source, "comment_dumps", "line")):
        if row.get("PostId"):
            posts[row["PostId"]].update(word for word in re.split(r"[\x00-\x20]+", row.get("Text", "").upper()) if word)
    names = {token for line in landed(source, "tag_files", "line") for token in tags(line)} - {""}
    assert_same_posts(tag_posts.tag_post_search(spark, source), plain_search(names, posts))


@pytest.mark.parametrize("k", [1, 3, 10])
def test_tag_posts_with_common_words(spark, k):
    # Invented posts: a few words stand in most of them, many posts are equal.
    draw = random.Random(k)
    posts = {f"p{i}": Counter(draw.choices("ABCDEFGHIJKLMNOP", [2 ** -j for j in range(16)], k=draw.choice([1, 2, 5, 12]))) for i in range(150)}
    names = {" ".join(draw.choices("ABCDEFGHIJKLMNOPQ", k=draw.randint(1, 5))) for _ in range(80)} | {"A", "A A", "Q", "A\tB"}
    counts = spark.createDataFrame([(post, word, n) for post, own in posts.items() for word, n in own.items()], "post_id string, word string, n long")
    assert_same_posts(tag_posts.best_posts(spark.createDataFrame([(name,) for name in names], "tag string"), counts, k), plain_search(names, posts, k))


def test_tag_posts_of_nothing(spark):
    none, tag = spark.createDataFrame([], "post_id string, word string, n long"), spark.createDataFrame([("A",)], "tag string")
    assert tag_posts.best_posts(tag, none).count() == 0
    assert tag_posts.best_posts(tag.limit(0), none).count() == 0


def plain_players(rows):
    """Per season, name -> (points, hundredths of value, category) of the line that counts."""
    seasons = defaultdict(dict)
    for file, line in rows:
        season, parts = re.findall(r"(?:^|/)season-([0-9]{4})(?=/)", file), line.split(",")
        if season and len(parts) == 17 and re.fullmatch(r"\s*[1-4]\s*", parts[4]) and re.fullmatch(r"\s*[0-9]+(\.[0-9]+)?\s*", parts[7]) and re.fullmatch(r"\s*-?[0-9]+\s*", parts[9]):
            own = (-int(parts[9]), round(float(parts[7]) * 100), int(parts[4]))
            seasons[season[-1]][parts[0]] = min(own, seasons[season[-1]].get(parts[0], own))
    return seasons


def player(name, category, value, points):
    return ",".join([name, "Club", "20", "GK", str(category), "1", "1", str(value), "1%", str(points), "1", "X", "0", "1", "1", "0", "0"])
