"""Writers: registry appends, versioned table replacement, exports."""
