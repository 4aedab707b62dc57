"""Adam optimizer for the NumPy models. See Kingma and Ba, "Adam" (2015)."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer that updates the arrays in ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


class FusedAdam:
    """Variant of ``Adam`` that updates one flat vector, for models with many small arrays.

    The arrays in ``weights`` are replaced by views of that vector.
    """

    def __init__(self, weights: Weights):
        self._vector = np.concatenate([w.ravel() for w in weights.values()])
        self._steps = 0
        self._sum, self._squares, self._work = (
            np.zeros_like(self._vector) for _ in range(3)
        )
        self._gradients = split_into_views(self._work, weights)
        weights.update(split_into_views(self._vector, weights))

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one Adam update.

        The moments are stored as exponentially decayed sums, which are 10 and 100 times the moving
        averages. These factors cancel out in the update.
        """
        self._steps += 1
        for name, view in self._gradients.items():
            view[...] = gradients[name]
        buffer = self._work
        self._sum *= 0.9
        self._sum += buffer
        self._squares *= 0.99
        self._squares += np.square(buffer, buffer)
        np.sqrt(self._squares, buffer)
        buffer += 1e-7
        np.divide(self._sum, buffer, buffer)
        buffer *= (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._vector -= buffer


def split_into_views(vector: np.ndarray, template: Weights) -> Weights:
    """Split a flat vector into views with the same names and shapes as ``template``."""
    parts = np.split(
        vector, np.cumsum([values.size for values in template.values()])[:-1]
    )
    return {
        name: part.reshape(template[name].shape) for name, part in zip(template, parts)
    }
