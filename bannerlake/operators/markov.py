"""Compute the removal effect of each state in an absorbing Markov chain."""

from collections.abc import Callable

import numpy
import pyarrow
from pyarrow.compute import index_in
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.workspace import checkpoint

_TOLERANCE = 1e-15
_MAX_SEARCH_DIRECTIONS = 60
_STEPS_PER_PASS = 4


def _make_solver(
    start: str, goal: str, num_tasks: int, max_passes: int
) -> Callable[[pyarrow.Table], pyarrow.Table]:
    """Build the per-task solver. As a closure it is serialised by value, so executors do not need this package."""

    def solve_visits(
        matvec: Callable[[numpy.ndarray], numpy.ndarray], num_states: int, state: int
    ) -> numpy.ndarray:
        """Solve v - Q v = e for the expected visits to `state` from every state, by generalised conjugate residuals."""
        rhs = numpy.eye(1, num_states, state)[0]
        visits = numpy.zeros(num_states)
        residual = rhs
        basis = []
        for _ in range(max_passes):
            direction = numpy.zeros(num_states)
            series_term = residual
            for _ in range(_STEPS_PER_PASS):
                direction = direction + series_term
                series_term = matvec(series_term)
            image = residual - series_term
            for basis_direction, basis_image in basis:
                projection = image @ basis_image
                direction = direction - projection * basis_direction
                image = image - projection * basis_image
            norm = numpy.sqrt(image @ image)
            direction, image = direction / norm, image / norm
            basis.append((direction, image))
            step_size = residual @ image
            visits = visits + step_size * direction
            residual = residual - step_size * image
            if (
                residual @ residual < _TOLERANCE**2
                or len(basis) == _MAX_SEARCH_DIRECTIONS
            ):
                # The updated residual accumulates rounding error, so recompute it before returning or restarting.
                residual = rhs - visits + matvec(visits)
                basis = []
                if residual @ residual < (10 * _TOLERANCE) ** 2 * (visits @ visits):
                    return visits
        raise ArithmeticError(
            f"The Markov chain did not converge in {max_passes} passes; do all its walks end?"
        )

    def solve(transitions: pyarrow.Table) -> pyarrow.Table:
        state_names = {
            state
            for column in ("source", "target")
            for state in transitions[column].unique().to_pylist()
        }
        states = [start, goal, *sorted(state_names - {start, goal})]
        sources, targets = (
            index_in(transitions[column], pyarrow.array(states)).to_numpy()
            for column in ("source", "target")
        )
        sources, targets, probs = (
            sources.astype(numpy.intp),
            targets.astype(numpy.intp),
            transitions["chance"].to_numpy(),
        )

        def matvec(vector: numpy.ndarray) -> numpy.ndarray:
            return numpy.bincount(sources, probs * vector[targets], len(states))

        goal_probs = solve_visits(matvec, len(states), states.index(goal))
        task_states = range(transitions["task"][0].as_py(), len(states), num_tasks)
        visit_columns = (
            solve_visits(matvec, len(states), state) for state in task_states
        )
        path_probs = [
            visits[0] / visits[state] * goal_probs[state]
            for state, visits in zip(task_states, visit_columns)
        ]
        shares = pyarrow.array(
            [prob / goal_probs[0] if goal_probs[0] else 0.0 for prob in path_probs],
            "double",
        )
        return pyarrow.table(
            {
                "state": pyarrow.array(
                    [states[state] for state in task_states], "string"
                ),
                "share": shares,
            }
        )

    return solve


def removal_effects(
    transitions: DataFrame, start: str, goal: str, max_passes: int = 5000
) -> DataFrame:
    """Compute the `share` of the probability of reaching `goal` from `start` that passes through each `state`.

    `transitions` holds the probability (`chance`) of moving from each `source` to each `target`; any remaining
    probability ends the walk. Given the fundamental matrix N = I + Q + Q^2 + ..., the probability of reaching the
    goal via state s is N[start, s] / N[s, s] * N[s, goal]. States are assigned to tasks round-robin. Each task gets
    a copy of the sparse transitions and solves for its own columns of N, raising an error if it does not converge.
    """
    num_tasks = transitions.sparkSession.sparkContext.defaultParallelism
    replicated = checkpoint(transitions).withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
    )
    by_task = replicated.repartitionById(num_tasks, "task").groupBy("task")
    return by_task.applyInArrow(
        _make_solver(start, goal, num_tasks, max_passes), "state string, share double"
    )
