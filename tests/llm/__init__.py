"""Tests for the training-data operators. All texts, chats and web records in these tests are synthetic."""
