"""Individual steps of the audit pipeline, each run over full tables.

Use these to debug a report row by inspecting the output of a single cleaning step, join,
conversion or rule. They call the same code as the audit itself.
"""
