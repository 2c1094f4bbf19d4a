"""Distances between long texts. All texts are made up."""

from unittest import mock

import numpy as np

from panelcast.llm import edit_distance
from panelcast.llm.texts import Texts


def test_long_texts_that_differ_in_one_stretch_need_no_table():
    line = "word " * 1000
    texts = Texts.of(
        [line, *(line[:2000] + "#" * edits + line[2001:] for edits in range(1, 101))]
    )
    with mock.patch.multiple(edit_distance, _in_strips=None, _slide=None):
        found = edit_distance.bounded_distances(
            texts, np.zeros(100, dtype=int), np.arange(1, 101), 80
        )
    assert found.tolist() == [min(edits, 81) for edits in range(1, 101)]
