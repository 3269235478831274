"""Validation that a checkpoint matches its output before anything is written.

Outputs skip batch IDs they already contain. This makes replays idempotent, but would silently drop
new records if the checkpoint were empty, stale or paired with another output.
"""

import secrets
from collections.abc import Sequence

from tallyflow.sources.files import VERSION_COLUMN, Folder

# Output directories written by an application's first and last stages.
_FIRST_STAGE_OUTPUTS = ("quarantine", "ledger", "choices", "moves")
_LAST_STAGE_OUTPUTS = ("log", "table")
# A pair ID is a generation number followed by this many random bits. The highest ID is active.
_RANDOM_BITS = 48


class CheckpointMismatch(ValueError):
    """Raised when a checkpoint is not the one last used to write an output."""


def validate_pairing(
    output: Folder, checkpoint: Folder, stages: Sequence[str], base_version: int
) -> None:
    """Raise if the output and checkpoint do not match; pair them if both are unused.

    `base_version` is the number of output versions carried over when restoring a lost checkpoint.
    """
    next_versions = {
        stage: _next_batch_id(checkpoint / stage) + base_version for stage in stages
    }
    stage_by_output = dict.fromkeys(_FIRST_STAGE_OUTPUTS, stages[0])
    stage_by_output |= dict.fromkeys(_LAST_STAGE_OUTPUTS, stages[-1])
    written_versions = {
        name: (output / name).numbered(VERSION_COLUMN) for name in stage_by_output
    }
    # Spark's built-in file sink also skips batch IDs it has already committed.
    stage_by_output["_spark_metadata"] = stages[-1]
    written_versions["_spark_metadata"] = (output / "_spark_metadata").numbered()
    for name, stage in stage_by_output.items():
        if (
            written_versions[name]
            and written_versions[name][-1] >= next_versions[stage]
        ):
            raise CheckpointMismatch(
                f"{output.path}/{name} holds results up to batch {written_versions[name][-1]}, of which "
                f"{checkpoint.path} knows {next_versions[stage]}: it is empty, outdated or another's"
            )

    if any(next_versions.values()):
        _require_same_id(output, checkpoint)
    else:
        pair_checkpoint(output, checkpoint)


def validate_checkpoint_owner(output: Folder, checkpoint: Folder, stage: str) -> None:
    """Raise if `stage` has begun a batch for another output. Nothing is written."""
    if _next_batch_id(checkpoint / stage):
        _require_same_id(output, checkpoint)


def pair_checkpoint(output: Folder, checkpoint: Folder) -> None:
    """Assign a new pair ID so that only `checkpoint` can be used to write to `output`."""
    generation = (
        max(_read_pair_id(output), _read_pair_id(checkpoint)) >> _RANDOM_BITS
    ) + 1
    pair_id = generation << _RANDOM_BITS | secrets.randbits(_RANDOM_BITS)
    for folder in (checkpoint, output):
        (folder / f"_pair/id={pair_id}").create()


def _require_same_id(output: Folder, checkpoint: Folder) -> None:
    if _read_pair_id(output) != _read_pair_id(checkpoint):
        raise CheckpointMismatch(
            f"{checkpoint.path} belongs to another output than {output.path}"
        )


def _read_pair_id(folder: Folder) -> int:
    return max((folder / "_pair").numbered("id"), default=0)


def _next_batch_id(stage_checkpoint: Folder) -> int:
    """Return the next batch ID, which equals the number of batches the query has started."""
    return max((stage_checkpoint / "offsets").numbered(), default=-1) + 1
