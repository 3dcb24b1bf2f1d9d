"""The document pipeline: stages applied in order, each written before the next starts."""

from larder.llm.stages import STAGES, run

__all__ = ["STAGES", "run"]
