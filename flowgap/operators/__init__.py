"""DataFrame operators: de-duplication, ACK matching, gaps, summaries and the link model."""
