"""Jobs that connect operators to sources and sinks.

Streaming job functions return a ``StreamingJob``; call its ``run`` method to start it. Batch jobs run when called.
"""
