"""Incremental UTF-8 decoding of arbitrary byte chunks, such as tokens, that may end mid-character."""

_READY, _NEED_1, _NEED_2, _NEED_3, _AFTER_E0, _AFTER_ED, _AFTER_F0, _AFTER_F4 = range(8)

# Well-formed byte sequences per the Unicode standard, as (state, lowest byte, highest byte, next state).
_TRANSITION_RULES = (
    (_READY, 0xC2, 0xDF, _NEED_1),
    (_READY, 0xE0, 0xE0, _AFTER_E0),
    (_READY, 0xE1, 0xEC, _NEED_2),
    (_READY, 0xED, 0xED, _AFTER_ED),
    (_READY, 0xEE, 0xEF, _NEED_2),
    (_READY, 0xF0, 0xF0, _AFTER_F0),
    (_READY, 0xF1, 0xF3, _NEED_3),
    (_READY, 0xF4, 0xF4, _AFTER_F4),
    (_NEED_1, 0x80, 0xBF, _READY),
    (_NEED_2, 0x80, 0xBF, _NEED_1),
    (_NEED_3, 0x80, 0xBF, _NEED_2),
    (_AFTER_E0, 0xA0, 0xBF, _NEED_1),
    (_AFTER_ED, 0x80, 0x9F, _NEED_1),
    (_AFTER_F0, 0x90, 0xBF, _NEED_2),
    (_AFTER_F4, 0x80, 0x8F, _NEED_2),
)
_NEXT_STATE = {
    (state, byte): target
    for state, low, high, target in _TRANSITION_RULES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, replacing invalid byte sequences with U+FFFD.

    The decoded text is independent of chunk boundaries.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk, buffering any incomplete trailing sequence."""
        data = self._held + data
        # UTF-8 resynchronizes at every lead byte, so the state depends only on the last few bytes.
        state, n_pending = _READY, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _NEXT_STATE:
                state, n_pending = _READY, 0
            state = _NEXT_STATE.get((state, byte), _READY)
            n_pending = 0 if state == _READY else n_pending + 1
        complete, self._held = (
            data[: len(data) - n_pending],
            data[len(data) - n_pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended mid-character and an empty string otherwise."""
        pending, self._held = self._held, b""
        return "�" if pending else ""
