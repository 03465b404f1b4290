"""Linear-chain conditional random field with two labels over binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Weights: one per feature for label 1, and one per pair of neighbouring labels."""

    emit: np.ndarray
    move: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: list[np.ndarray], steps: int = 300,
            rate: float = 0.1, decay: float = 1e-3) -> "Chain":
        """Maximise the likelihood of labelled sequences by Adam.

        Sequences are padded and handled side by side; the forward-backward
        recursion runs over positions.
        """
        n, longest, width = len(rows), max(map(len, rows)), rows[0].shape[1]
        x = np.zeros((n, longest, width), np.float32)
        y = np.zeros((n, longest), int)
        real = np.zeros((n, longest), bool)
        for i, (row, label) in enumerate(zip(rows, labels)):
            x[i, :len(row)], y[i, :len(row)], real[i, :len(row)] = row, label, True
        truth_emit = np.einsum("ntf,nt->f", x, y * real)
        both = real[:, 1:]
        truth_move = np.bincount((y[:, :-1] * 2 + y[:, 1:])[both], minlength=4).reshape(2, 2)
        theta = np.zeros(width + 4)
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            emit, move = theta[:width], theta[width:].reshape(2, 2)
            score = np.zeros((n, longest, 2))
            score[..., 1] = x @ emit
            ahead = [score[:, 0]]
            for t in range(1, longest):
                reach = np.logaddexp.reduce(ahead[-1][:, :, None] + move, axis=1) + score[:, t]
                ahead.append(np.where(real[:, t, None], reach, ahead[-1]))
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            back = np.zeros((n, 2))
            hope_emit, hope_move = np.zeros((n, longest)), np.zeros((2, 2))
            for t in range(longest - 1, -1, -1):
                share = np.exp(ahead[t] + back - total[:, None])
                hope_emit[:, t] = share[:, 1] * real[:, t]
                if t:
                    pair = ahead[t - 1][:, :, None] + move + (score[:, t] + back)[:, None, :]
                    hope_move += (np.exp(pair - total[:, None, None])
                                  * real[:, t, None, None]).sum(0)
                    prior = np.logaddexp.reduce(move + (score[:, t] + back)[:, None, :], axis=2)
                    back = np.where(real[:, t, None], prior, back)
            slope = np.concatenate([truth_emit - np.einsum("ntf,nt->f", x, hope_emit),
                                    (truth_move - hope_move).ravel()]) / n - decay * theta
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope ** 2
            theta = theta + rate * (first / (1 - 0.9 ** step)) / (
                np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return cls(theta[:width], theta[width:].reshape(2, 2))

    def decode(self, rows: np.ndarray) -> list[int]:
        """Most likely labels of one sequence, by Viterbi."""
        (m00, m01), (m10, m11) = self.move.tolist()
        zero, one, back = 0.0, 0.0, []
        for t, score in enumerate((rows @ self.emit).tolist()):
            if not t:
                one = score
                continue
            from0, from1 = zero + m00 < one + m10, zero + m01 < one + m11
            back.append((from0, from1))
            zero, one = max(zero + m00, one + m10), max(zero + m01, one + m11) + score
        label = int(one > zero)
        out = [label]
        for steps in reversed(back):
            label = int(steps[label])
            out.append(label)
        return out[::-1]
