"""Jobs and reports: the in-place table job, the file job, manifest sweeps, audit records,
policy validation and verification, and retention reports over a member data lake."""
