"""Main text of small pages, made up for the test, with the class names that sites give to whole pages."""

from __future__ import annotations

import random
import time

import pytest
from cartwright.llm.main_text import best_stretch, fit_weights, main_text

WEIGHTS = fit_weights()
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
FOOT = "<footer><p>All rights reserved by us</p></footer>"
BLOCKS = ["The title of it", "First paragraph tells a story in some words.", "Second one goes on for a while and ends the story."]
STORY = f"<h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</p><p>{BLOCKS[2]}</p>"
ADVERT = "<div class='ad-slot'><p>" + "Buy two for the price of one now and save a lot of money today. " * 8 + "</p></div>"
TALK = "<div class='thread'>" + "<div><p>I do not agree with this at all, said a reader who wrote many words about it.</p></div>" * 12 + "</div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body class='home page has-sidebar header-fixed'>{MENU}<div>{STORY}</div>{FOOT}</body>",
        f"<body class='ads-enabled'>{MENU}<div>{STORY}</div>{FOOT}</body>",
        f"<body>{MENU}<article class='post comments-open'>{STORY}</article>{FOOT}</body>",
        f"<body>{MENU}<article>{STORY}</article>{TALK}{FOOT}</body>",
        f"<body><div class='sidebar-left'>{MENU}<article>{STORY}</article>{FOOT}</div></body>",
        f"<body>{MENU}<article>{STORY.replace('<p>Second', ADVERT + '<p>Second')}</article>{FOOT}</body>",
    ],
)
def test_the_whole_article_is_kept_and_nothing_else(page):
    assert main_text(page, WEIGHTS).split("\n") == BLOCKS


def test_an_advert_between_short_paragraphs_parts_no_text():
    page = f"<body>{MENU}<article><p>A short first line here.</p>{ADVERT}<p>A short second line here.</p></article>{FOOT}</body>"
    assert main_text(page, WEIGHTS) == "A short first line here.\nA short second line here."


def test_best_stretch_is_the_best_of_all():
    rng = random.Random(4)
    for n in (0, 1, 2, 7, 20) * 20:
        scores = [rng.randint(-5, 4) for _ in range(n)]
        begin, end = best_stretch(scores)
        assert sum(scores[begin:end]) == max([0, *(sum(scores[a:b]) for a in range(n) for b in range(a, n + 1))])


def test_time_does_not_grow_with_the_square_of_open_elements():
    def seconds(n):
        start = time.perf_counter()
        main_text("<div>x <b>" * n, WEIGHTS)
        return time.perf_counter() - start

    seconds(100)
    assert min(seconds(16_000) for _ in range(3)) < 8 * max(0.02, min(seconds(4000) for _ in range(3)))
