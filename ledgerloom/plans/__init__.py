"""Entry points that read a snapshot folder and run one job each."""
