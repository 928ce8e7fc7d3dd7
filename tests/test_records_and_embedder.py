"""JSON chunk records and the HTTP embedder's batch and retry rules."""

import json

import pytest

from passage_engine.operators.embedding import HttpEmbedder


def _lines(spark, lines):
    return spark.createDataFrame([(i, 0, s) for i, s in enumerate(lines)], "line_no bigint, shard int, line string")


class FakeTransport:
    """Answers scripted responses and records each request (made up for the test)."""

    def __init__(self, replies):
        self.replies = list(replies)
        self.calls = []

    def __call__(self, url, payload):
        self.calls.append(payload)
        reply = self.replies.pop(0)
        return reply if isinstance(reply, tuple) else (200, json.dumps(reply))


def test_batch_ok():
    t = FakeTransport([{"embeddings": [[1, 0], [0, 1]]}])
    assert HttpEmbedder(transport=t).embed_texts(["a", "b"]) == [[1.0, 0.0], [0.0, 1.0]]
    assert len(t.calls) == 1


def test_partial_empty_batch_is_kept():
    t = FakeTransport([{"embeddings": [[], [0, 1]]}])
    assert HttpEmbedder(transport=t).embed_texts(["a", "b"]) == [[], [0.0, 1.0]]


@pytest.mark.parametrize("first", [{"embedding": []}, (500, "boom"), (200, "not json"), {"embedding": [1, 0]}])
def test_retry_one_text_at_a_time(first):
    t = FakeTransport([first, {"embedding": [1, 0]}, {"embedding": [0, 1]}])
    assert HttpEmbedder(transport=t).embed_texts(["a", "b"]) == [[1.0, 0.0], [0.0, 1.0]]
    assert [c.get("prompt") for c in t.calls[1:]] == ["a", "b"]


def test_failed_retry_is_an_error():
    t = FakeTransport([(500, "x"), (500, "y")])
    with pytest.raises(RuntimeError):
        HttpEmbedder(transport=t).embed_texts(["a"])


def test_empty_input_makes_no_call():
    t = FakeTransport([])
    assert HttpEmbedder(transport=t).embed_texts([]) == []
