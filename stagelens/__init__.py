"""stagelens: a Spark engine for daily sensor panels and the policy stages that apply to them.

The library turns raw per-station daily feed lines and a hand-entered calendar of
policy stage changes into a validated station-day panel, and describes readings
around each change.  Every operator is a ``DataFrame -> DataFrame`` function; the
``jobs`` module binds each one to the input tables found under a directory.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
