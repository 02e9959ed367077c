"""Score and rank cuisines from restaurant reviews on Apache Spark."""

from platescore.operators.ranking import rank
from platescore.operators.summary import summarize

__all__ = ["rank", "summarize"]
