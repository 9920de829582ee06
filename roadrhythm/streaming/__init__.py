"""Tables updated incrementally from streams.

Sensor rows arrive days late and none may be dropped, so a watermark could never evict executor
state. State is kept in the output tables instead: each micro-batch is aggregated and merged into
the affected date partitions, so memory use does not grow over the lifetime of the stream.
"""
