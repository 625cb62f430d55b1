"""Tables that are updated incrementally, batch by batch, instead of fully reloaded."""
