"""Stream forms of the order, wallet and strike jobs.

Each reads its feed with Structured Streaming and gives the batch job's answer
for any cut into micro-batches and across a restart.  The order and wallet
streams run the batch jobs on events that the watermark has passed
(``ordered``).  The strike stream keeps a small state for each user.

A bounded feed ends with a heartbeat row (a null key and a late timestamp):
it moves the watermark past the last real event and is then discarded.
"""
