"""Readers and writers for the ledger, its dimensions and result tables."""
