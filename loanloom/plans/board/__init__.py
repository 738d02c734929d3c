"""The live board of loans disbursed per branch."""
