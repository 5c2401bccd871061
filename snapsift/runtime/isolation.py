"""Failure isolation for multi-table jobs, so that one failing table does not fail the others."""

from collections.abc import Callable, Sequence

from snapsift.keys import Item


def run_with_failure_isolation(
    action: Callable[[Sequence[Item]], object], items: Sequence[Item]
) -> dict[Item, Exception]:
    """Run ``action`` on the whole batch, bisecting and retrying on failure. Return the error for each failed item."""
    try:
        if items:
            action(items)
    except Exception as error:
        if len(items) == 1:
            return {items[0]: error}
        middle = len(items) // 2
        return run_with_failure_isolation(
            action, items[:middle]
        ) | run_with_failure_isolation(action, items[middle:])
    return {}
