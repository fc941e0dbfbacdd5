"""Forward-backward inference in a linear-chain conditional random field."""

import numpy as np

_BLOCK_SIZE = 64


class ChainMarginals:
    """Marginal label probabilities for a batch of concatenated sequences.

    Args:
        emissions: The score of every label (row) at every position (column).
        start_mask: True at the first position of each sequence.
        transitions: The transition score from one label (row) to the next (column).
    """

    def __init__(
        self, emissions: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
    ):
        self._starts = start_mask
        self._potentials = np.exp(emissions - emissions.max(axis=0))
        self._transfer = np.exp(transitions - transitions.max())
        end_mask = np.roll(start_mask, -1)
        self._forward = _forward_messages(
            self._potentials, start_mask, self._transfer.T
        )
        self._backward = _forward_messages(
            self._potentials[:, ::-1], end_mask[::-1], self._transfer
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the probability of every label at every position, given the whole sequence."""
        joint = self._forward * self._potentials * self._backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = (self._forward * self._potentials)[:, :-1]
        backward = (self._backward * self._potentials)[:, 1:]
        weights = ~self._starts[1:] / (forward * (self._transfer @ backward)).sum(
            axis=0
        )
        return self._transfer * ((forward * weights) @ backward.T)


def _forward_messages(
    potentials: np.ndarray, start_mask: np.ndarray, transfer: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from all earlier positions in its sequence.

    Positions are split into blocks and vectorised across them, so one long sequence is as fast as
    many short ones. Each sweep feeds a block its predecessor's output from the previous sweep. The
    fixed point, usually reached in the second sweep, equals the result of the sequential recursion.
    """
    n_labels, length = potentials.shape
    n_blocks = -(-length // _BLOCK_SIZE)
    padding = -length % _BLOCK_SIZE
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    padded = np.ascontiguousarray(
        padded.reshape(n_labels, n_blocks, _BLOCK_SIZE).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(start_mask, (0, padding), constant_values=True)
        .reshape(n_blocks, _BLOCK_SIZE)
        .T
    )
    incoming = np.empty_like(padded)
    block_inputs = np.full((n_labels, n_blocks), 1 / n_labels)
    while True:
        message = block_inputs
        for step in range(_BLOCK_SIZE):
            np.matmul(transfer, message, out=incoming[step])
            incoming[step][:, reset_mask[step]] = 1
            message = incoming[step] * padded[step]
            message /= message.sum(axis=0)
        if np.allclose(
            message[:, :-1], block_inputs[:, 1:], rtol=1e-12, atol=0, equal_nan=True
        ):
            return incoming.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
        block_inputs[:, 1:] = message[:, :-1]
