"""Inject a failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from wardtally.sources.files import Folder


@contextmanager
def stopped_before_publishing(place: str) -> Iterator[None]:
    """Fail the move that publishes staged output to a path containing `place`, and expect the job to raise."""
    original_move = Folder.move

    def move_or_fail(folder: Folder, name: str, target: str) -> None:
        if place in f"{folder.path}/{target}":
            raise OSError("made-up power cut")
        original_move(folder, name, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up power cut"
    ):
        patch.setattr(Folder, "move", move_or_fail)
        yield
