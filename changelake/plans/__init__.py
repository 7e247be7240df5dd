"""The banking models: source table contracts, staging, marts, history,
reports and the runnable jobs that compose the operators over them."""
