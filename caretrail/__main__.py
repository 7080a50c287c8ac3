from caretrail.cli import main

raise SystemExit(main())
