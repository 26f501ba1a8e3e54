"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields the
same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The merges therefore define an
automaton that picks token boundaries nondeterministically and accepts a token only after a compatible predecessor.

Each deterministic state is a lookahead buffer: the bytes read but not yet emitted. It represents all remaining
candidate tokenizations, one per offset where an incomplete token could start. A token is emitted as soon as all
candidates begin with it, which takes only a few tokens of lookahead regardless of input length.
"""

from collections.abc import Mapping
from math import inf

Tokens = tuple[int, ...]
# One step in a token's merge history: the rank of the next merge, and the first and last parts before that merge.
_Stage = tuple[float, bytes, bytes]

START = b""
_BYTES = [bytes([value]) for value in range(256)]


class MergeTransducer:
    """A streaming BPE encoder. The adjacent pair whose concatenation is lowest in ``ranks`` is merged first.

    Transitions are computed on first use and cached. The cache is cleared at ``max_transitions`` to bound memory.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 340_000
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._longest = max(map(len, ranks))
        self._histories: dict[int, list[_Stage]] = {}
        self._transitions: dict[bytes, tuple[Tokens, bytes]] = {}
        self._shared: dict[Tokens | bytes, Tokens | bytes] = {}
        self._final_outputs: dict[bytes, Tokens] = {START: ()}

    def __len__(self) -> int:
        return len(self._transitions)

    def encode(self, data: bytes) -> list[int]:
        """Encode ``data`` as a complete input and return its tokens."""
        tokens, state = self.feed(START, data)
        tokens += self.finish(state)
        return tokens

    def feed(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume ``data`` starting from ``state`` and return the emitted tokens and the next state."""
        tokens: list[int] = []
        get_cached_transition = self._transitions.get
        for byte in data:
            lookahead = state + _BYTES[byte]
            emitted, state = get_cached_transition(lookahead) or self._determinise(
                lookahead
            )
            tokens += emitted
        return tokens, state

    def finish(self, state: bytes) -> Tokens:
        """Return the remaining tokens when the input ends in ``state``."""
        outputs = self._final_outputs
        cached_length = len(state)
        while (tokens := outputs.get(state[:cached_length])) is None:
            cached_length -= 1
        for end in range(cached_length + 1, len(state) + 1):
            tokens = outputs[state[:end]] = self._with_last_token(state[:end])
        return tokens

    def _determinise(self, lookahead: bytes) -> tuple[Tokens, bytes]:
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._shared.clear()
            self._final_outputs = {START: ()}
        common_prefix = () if lookahead in self._unfinished else self.finish(lookahead)
        for start in range(max(0, len(lookahead) - self._longest), len(lookahead)):
            if common_prefix and lookahead[start:] in self._unfinished:
                candidate = self.finish(lookahead[:start])
                while candidate[: len(common_prefix)] != common_prefix:
                    common_prefix = common_prefix[:-1]
        state = lookahead[sum(len(self._tokens[token]) for token in common_prefix) :]
        if common_prefix:
            del self._final_outputs[lookahead]
        # Many transitions share an output or target state, so intern both to save memory.
        intern = self._shared.setdefault
        transition = self._transitions[lookahead] = (
            intern(common_prefix, common_prefix),
            intern(state, state),
        )
        return transition

    def _with_last_token(self, data: bytes) -> Tokens:
        """Encode ``data`` by extending a prefix's encoding with the unique compatible final token."""
        for start in range(max(0, len(data) - self._longest), len(data)):
            if (token := self._ranks.get(data[start:])) is not None and self._history(
                token
            ):
                prefix_tokens = self.finish(data[:start])
                if not prefix_tokens or self._stay_apart(prefix_tokens[-1], token):
                    return (*prefix_tokens, token)
        raise ValueError(f"The ranks have no token for the byte {data[-1]}.")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay two adjacent tokens' merges in rank order and return True if no merge crosses their boundary."""
        left_stages = iter(self._history(left))
        right_stages = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, tail = next(left_stages)
            else:
                right_rank, head, _ = next(right_stages)

    def _history(self, token: int) -> list[_Stage]:
        """Return the merge stages that build a token from its bytes, or an empty list if it is unreachable."""
        if token not in self._histories:
            parts = [_BYTES[byte] for byte in self._tokens[token]]
            stages = []
            while not stages or stages[-1][0] < inf:
                merges = (
                    (self._ranks.get(parts[i] + parts[i + 1], inf), i)
                    for i in range(len(parts) - 1)
                )
                rank, i = min(merges, default=(inf, 0))
                stages.append((rank, parts[0], parts[-1]))
                if rank < inf:
                    parts[i : i + 2] = [self._tokens[rank]]
            self._histories[token] = stages if len(parts) == 1 else []
        return self._histories[token]
